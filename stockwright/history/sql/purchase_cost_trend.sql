WITH months AS (
    SELECT item_no, strftime(posting_date, '%Y-%m') AS year_month,
        sum(invoiced_quantity)::DECIMAL(25, 2) AS invoiced_qty,
        sum(coalesce(cost_amount_actual, 0))::DECIMAL(25, 2) AS cost
    FROM value_entries
    WHERE entry_type = 0
    GROUP BY ALL
    HAVING invoiced_qty > 0
)
SELECT *, cost / invoiced_qty AS unit_cost, lag(year_month) OVER by_month AS previous_month,
    lag(cost / invoiced_qty) OVER by_month AS previous_unit_cost,
    100 * (cost * lag(invoiced_qty) OVER by_month - lag(cost) OVER by_month * invoiced_qty)
        / nullif(lag(cost) OVER by_month * invoiced_qty, 0) AS change_pct
FROM months
WINDOW by_month AS (PARTITION BY item_no ORDER BY year_month)
