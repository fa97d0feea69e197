-- uses: observed_lead_times, receipt_location_backfill, order_fill_rate, vendor_returns
WITH lines AS (
    SELECT company, receipt_no, po_no, receipt_date, vendor_no, item_no,
        coalesce(location_code, '') AS location_code,
        date_trunc('month', receipt_date)::DATE AS period_start, max(qty_received) AS quantity,
        max(days_variance) AS variance
    FROM observed_lead_times JOIN receipt_location_backfill USING (company, receipt_no, item_no)
    WHERE vendor_no <> ''
    GROUP BY ALL
),
by_line AS (
    SELECT vendor_no, location_code, period_start, count(*) AS total_lines,
        100 * avg((variance <= 0)::INT) AS otd_pct, avg(variance) AS avg_days_variance,
        sum(quantity) AS received
    FROM lines
    GROUP BY ALL
),
by_order AS (
    SELECT o.vendor_no, location_code, period_start, count(*) AS total_orders,
        count(*) FILTER (worst <= 0) AS on_time_orders, avg(fill_pct) AS fill_rate_pct
    FROM (
        SELECT vendor_no, location_code, period_start, company, po_no, max(variance) AS worst
        FROM lines
        GROUP BY ALL
    ) AS o
    LEFT JOIN order_fill_rate USING (company, po_no)
    GROUP BY ALL
),
located_returns AS (
    SELECT vendor_no, date_trunc('month', posting_date)::DATE AS period_start, quantity, coalesce((
        SELECT min(m.location_code) FROM item_ledger AS m
        WHERE entry_type = 0 AND m.location_code <> '' AND m.company = r.company
            AND m.item_no = r.item_no AND document_no = return_no
    ), '') AS location_code
    FROM vendor_returns AS r
)
SELECT vendor_no, location_code, period_start, total_orders, on_time_orders, total_lines, otd_pct,
    avg_days_variance, fill_rate_pct, coalesce(returned, 0)::DECIMAL(25, 2) AS return_qty,
    100 * return_qty / received AS return_pct
FROM by_line
JOIN by_order USING (vendor_no, location_code, period_start)
LEFT JOIN (
    SELECT vendor_no, location_code, period_start, sum(quantity) AS returned
    FROM located_returns
    GROUP BY ALL
) USING (vendor_no, location_code, period_start)
