WITH entries AS (
    SELECT item_no, coalesce(location_code, '') AS location_code, posting_date, entry_type,
        coalesce(cost_amount_actual, 0) + coalesce(cost_amount_expected, 0) AS cost,
        coalesce(sales_amount_actual, 0) + coalesce(sales_amount_expected, 0) AS revenue,
        posting_date >= DATE '2024-06-01' AS in_year
    FROM value_entries
    WHERE posting_date <= DATE '2025-05-31'
),
month_ends AS (SELECT last_day(DATE '2024-06-01' + to_months(n::INT)) AS month_end FROM range(12) AS t (n)),
averages AS (
    SELECT item_no, location_code, sum(cost)::DOUBLE / 12 AS average_value
    FROM entries JOIN month_ends ON posting_date <= month_end
    GROUP BY ALL
)
SELECT item_no, location_code, sum(if(in_year, 0, cost))::DECIMAL(25, 2) AS opening_value,
    sum(cost)::DECIMAL(25, 2) AS closing_value, average_value,
    sum(if(in_year AND entry_type = 1, revenue, 0))::DECIMAL(25, 2) AS sales,
    sum(if(in_year AND entry_type = 1, -cost, 0))::DECIMAL(25, 2) AS cost_of_sales,
    if(average_value > 0, cost_of_sales / average_value, NULL) AS turns,
    if(average_value > 0, (sales - cost_of_sales) / average_value, NULL) AS margin_return
FROM entries JOIN averages USING (item_no, location_code)
GROUP BY item_no, location_code, average_value
HAVING bool_or(in_year) OR opening_value <> 0
