-- uses: daily_invoiced, order_review_carryover, backlog_order_summary
WITH targets AS (
    SELECT * FROM app_settings WHERE kind = 'pacing' AND on_date = DATE '2025-06-01'
    QUALIFY code = max(code) OVER (PARTITION BY budget_group)
),
invoiced AS (
    SELECT budget_group, arg_max(mtd_amount, invoice_date) AS so_far
    FROM daily_invoiced
    WHERE invoice_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-18'
    GROUP BY 1
),
confirmed AS (
    SELECT budget_group, sum(s.total_amount) AS to_ship
    FROM backlog_order_summary AS s JOIN order_review_carryover USING (source_system, document_no)
    WHERE answer = 'Yes'
    GROUP BY 1
)
SELECT DATE '2025-06-18' AS snapshot_date, budget_group,
    coalesce(amount, 0)::DECIMAL(25, 2) AS budget, coalesce(forecast, 0)::DECIMAL(25, 2) AS forecast,
    coalesce(so_far, 0)::DECIMAL(25, 2) AS actual_invoiced_mtd,
    coalesce(shipped_not_invoiced, 0)::DECIMAL(25, 2) AS current_sni,
    coalesce(to_ship, 0)::DECIMAL(25, 2) AS confirmed_backlog,
    (actual_invoiced_mtd + current_sni + confirmed_backlog)::DECIMAL(25, 2) AS projected_month_end,
    (projected_month_end - coalesce(forecast, 0))::DECIMAL(25, 2) AS gap_to_forecast,
    (projected_month_end - budget)::DECIMAL(25, 2) AS gap_to_budget
FROM (SELECT DISTINCT budget_group FROM app_settings WHERE kind = 'budget_map')
LEFT JOIN targets USING (budget_group)
LEFT JOIN invoiced USING (budget_group)
LEFT JOIN confirmed USING (budget_group)
WHERE budget_group IS NOT NULL
