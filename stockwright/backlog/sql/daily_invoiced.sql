WITH figures AS (
    SELECT budget_group, on_date AS invoice_date, last(coalesce(amount, 0) ORDER BY code) AS mtd_amount
    FROM app_settings
    WHERE kind = 'mtd_invoiced' AND budget_group IS NOT NULL AND on_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (mtd_amount - lag(mtd_amount, 1, 0) OVER (same_month ORDER BY invoice_date))::DECIMAL(25, 2)
        AS daily_amount,
    invoice_date = max(invoice_date) OVER same_month AS is_latest
FROM figures
WINDOW same_month AS (PARTITION BY budget_group, last_day(invoice_date))
