-- uses: backlog_refresh, backlog_csv_import, api_pull_status, planner_state_upsert, month_end_projection
WITH pulled AS (SELECT source_system FROM api_pull_status WHERE is_current AND source_system <> 'DELTA'),
lines AS (
    SELECT *, 'api' AS origin, outstanding_amount::DECIMAL(25, 2) AS cents
    FROM backlog_refresh SEMI JOIN pulled USING (source_system)
    UNION ALL BY NAME
    SELECT *, 'spreadsheet' AS origin, outstanding_amount::VARCHAR::DECIMAL(25, 2) AS cents
    FROM backlog_csv_import ANTI JOIN pulled USING (source_system)
),
orders AS (
    SELECT source_system, document_no, origin, first(customer_no ORDER BY line_no) AS customer_no,
        first(salesperson ORDER BY line_no) AS salesperson,
        first(order_date ORDER BY line_no) AS order_date,
        first(budget_group ORDER BY line_no) AS budget_group,
        coalesce(string_agg(DISTINCT buyer_name, '; ' ORDER BY buyer_name)
            FILTER (buyer_name <> ''), '') AS buyer_names,
        coalesce(string_agg(DISTINCT vendor_name, '; ' ORDER BY vendor_name)
            FILTER (vendor_name <> ''), '') AS vendor_names,
        coalesce(string_agg(DISTINCT location_code, ',' ORDER BY location_code)
            FILTER (location_code <> ''), '') AS location_codes,
        count(*) AS line_count, sum(cents)::DECIMAL(25, 2) AS total_amount,
        sum(if(status = 'In Stock; Ship', cents, 0))::DECIMAL(25, 2) AS in_stock_amount,
        sum(if(status = 'On PO', cents, 0))::DECIMAL(25, 2) AS on_po_amount,
        sum(if(status = 'Needs PO', cents, 0))::DECIMAL(25, 2) AS needs_po_amount,
        (total_amount - in_stock_amount - on_po_amount - needs_po_amount)::DECIMAL(25, 2)
            AS in_work_amount,
        min(shipment_date) AS earliest_ship, max(shipment_date) AS latest_ship,
        count(DISTINCT shipment_date) > 1 AS mixed_ship_dates,
        greatest(DATE '2025-06-18' - earliest_ship, 0)::INT AS days_late
    FROM lines LEFT JOIN app_settings ON kind = 'budget_map' AND code = location_code
    GROUP BY 1, 2, 3
),
reviewed AS (
    SELECT orders.*, CASE lower(trim(ship_this_month, ' ')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No'
        ELSE 'Unreviewed'
    END AS answer
    FROM orders LEFT JOIN planner_state_upsert ON kind = 'order_review' AND ref_no = document_no
)
SELECT reviewed.*, (
    actual_invoiced_mtd + current_sni
        + sum(if(answer = 'Yes', total_amount, 0)) OVER (PARTITION BY budget_group)
)::DECIMAL(25, 2) AS group_projected_month_end
FROM reviewed LEFT JOIN month_end_projection USING (budget_group)
