-- uses: vendor_invoices
WITH invoices AS (
    SELECT company, vendor_no, strftime(posting_date, '%Y-%m') AS year_month, count(*) AS n,
        -sum(amount) AS billed,
        -sum(remaining_amount) FILTER (is_open AND due_date < DATE '2025-06-18') AS due
    FROM vendor_invoices
    GROUP BY ALL
),
purchases AS (
    SELECT company, source_no AS vendor_no, strftime(posting_date, '%Y-%m') AS year_month,
        sum(cost_amount_actual) AS cost
    FROM value_entries
    WHERE entry_type = 0 AND posting_date >= DATE '2023-06-18' AND source_no <> ''
    GROUP BY ALL
)
SELECT company, vendor_no, year_month, coalesce(n, 0) AS invoice_count,
    coalesce(billed, 0)::DECIMAL(25, 2) AS invoiced, coalesce(cost, 0)::DECIMAL(25, 2) AS purchased,
    (invoiced - purchased)::DECIMAL(25, 2) AS difference, coalesce(due, 0)::DECIMAL(25, 2) AS overdue
FROM invoices FULL JOIN purchases USING (company, vendor_no, year_month)
