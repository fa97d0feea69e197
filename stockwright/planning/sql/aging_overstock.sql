-- uses: demand_summary
WITH stock AS (
    SELECT item_no, coalesce(location_code, '') AS location_code,
        sum(quantity)::DECIMAL(25, 2) AS qty_on_hand, max(posting_date) AS date_last_movement
    FROM item_ledger
    WHERE posting_date <= DATE '2025-06-18'
    GROUP BY 1, 2
)
SELECT stock.*, (DATE '2025-06-18' - date_last_movement)::INT AS days_since_last_movement,
    days_since_last_movement >= 180 AS aging_flag, greatest(adu * 252, 0) AS annual_usage,
    qty_on_hand * 182 > 2 * 365 * coalesce(total_qty_used, 0) AS overstock_flag,
    qty_on_hand / nullif(annual_usage, 0) AS overstock_ratio,
    (qty_on_hand * unit_cost)::DOUBLE AS stock_value
FROM stock
LEFT JOIN demand_summary USING (item_no, location_code)
LEFT JOIN (FROM item_master WHERE company = 'MAIN') USING (item_no)
WHERE qty_on_hand > 0
