-- uses: replenishment_plan, demand_summary, item_exclusions, planner_state_upsert
WITH planned AS (
    SELECT plan.*, (total_qty_used * 100)::HUGEINT * 365 AS per_day, 182 * 252 AS divisor
    FROM replenishment_plan AS plan
    JOIN demand_summary USING (item_no, location_code)
    SEMI JOIN (FROM item_master WHERE company = 'MAIN' AND NOT blocked) USING (item_no)
    ANTI JOIN (FROM item_exclusions WHERE excluded) USING (item_no, location_code)
    ANTI JOIN planner_state_upsert
        ON kind = 'item_supplement' AND ref_no = plan.item_no AND stocking_override = 'Do not stock'
    WHERE plan.adu > 0 AND plan.location_code <> ''
),
rounded AS (
    SELECT *, (2 * per_day * ss_days + divisor) // (2 * divisor) AS safety_hundredths,
        (2 * per_day * (ss_days + lead_time_days) + divisor) // (2 * divisor) AS point_hundredths
    FROM planned
)
SELECT item_no, location_code, coalesce(vendor_no, '') AS vendor_no,
    lead_time_days || 'D' AS lead_time_calc, 'Fixed Reorder Qty' AS reordering_policy,
    '10D' AS lot_accumulation_period, '20D' AS rescheduling_period,
    (safety_hundredths::BIGINT * 0.01)::DECIMAL(25, 2) AS safety_stock_qty,
    (point_hundredths::BIGINT * 0.01)::DECIMAL(25, 2) AS reorder_point,
    min_order_qty::DECIMAL(25, 2) AS reorder_quantity,
    (point_hundredths::BIGINT * 0.01 + reorder_quantity)::DECIMAL(25, 2) AS maximum_inventory
FROM rounded
