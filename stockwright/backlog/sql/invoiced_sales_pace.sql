WITH days AS (
    SELECT coalesce(budget_group, 'Unmapped') AS budget_group, posting_date AS invoice_date,
        sum(coalesce(sales_amount_actual, 0))::DECIMAL(25, 2) AS daily_amount,
        list_filter(
            generate_series(date_trunc('month', posting_date), last_day(posting_date), INTERVAL 1 DAY),
            lambda day: isodow(day) <= 5) AS working
    FROM value_entries LEFT JOIN app_settings ON kind = 'budget_map' AND code = location_code
    WHERE entry_type = 1 AND posting_date <= DATE '2025-06-18'
    GROUP BY 1, 2
)
SELECT budget_group, invoice_date, daily_amount,
    (sum(daily_amount) OVER (PARTITION BY budget_group, last_day(invoice_date)
        ORDER BY invoice_date))::DECIMAL(25, 2) AS mtd_amount,
    len(list_filter(working, lambda day: day <= invoice_date))::INT AS days_elapsed,
    len(working)::INT AS days_in_month,
    mtd_amount / nullif(days_elapsed, 0) * days_in_month AS run_rate
FROM days
