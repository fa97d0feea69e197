-- uses: observed_lead_times, purchase_order_lines
-- All spend measures of every vendor in each standard period.
WITH periods (period, first_day, last_day) AS (VALUES
    ('ytd', DATE '2025-01-01', DATE '2025-06-18'),
    ('rolling_12m', DATE '2024-06-18', DATE '2025-06-18'),
    ('calendar_year', DATE '2025-01-01', DATE '2025-12-31'),
    ('last_year', DATE '2024-01-01', DATE '2024-12-31')
),
lines AS (
    SELECT vendor_no, period, company, receipt_no, item_no, count(*) AS copies,
        sum(qty_received::DECIMAL(25, 2) * coalesce(unit_cost, 0)) AS raw,
        max(qty_received)::DECIMAL(25, 2) * max(coalesce(unit_cost, 0)) AS once
    FROM observed_lead_times JOIN periods ON receipt_date BETWEEN first_day AND last_day
    WHERE item_no <> ''
    GROUP BY ALL
),
receipts AS (
    SELECT vendor_no, period, sum(copies)::BIGINT AS receipt_rows, count(*) AS unique_lines,
        (((200 * receipt_rows + unique_lines) // (2 * unique_lines)) * 0.01)::DECIMAL(15, 2)
            AS dup_factor,
        sum(raw)::DOUBLE AS raw_spend, sum(once)::DOUBLE AS dedup_spend
    FROM lines
    GROUP BY 1, 2
),
ledger AS (
    SELECT source_no AS vendor_no, period,
        sum(coalesce(cost_amount_actual, 0))::DECIMAL(25, 2) AS ledger_spend
    FROM value_entries JOIN periods ON posting_date BETWEEN first_day AND last_day
    WHERE entry_type = 0
    GROUP BY ALL
),
orders AS (
    SELECT vendor_no, period, sum(quantity_received::DECIMAL(25, 2) * unit_cost)::DOUBLE AS po_spend
    FROM purchase_order_lines JOIN periods ON order_date BETWEEN first_day AND last_day
    WHERE quantity_received > 0
    GROUP BY ALL
)
SELECT *
FROM receipts FULL JOIN ledger USING (vendor_no, period) FULL JOIN orders USING (vendor_no, period)
WHERE vendor_no <> ''
