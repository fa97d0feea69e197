SELECT source_no AS vendor_no, strftime(posting_date, '%Y-%m') AS year_month,
    sum(cost)::DECIMAL(25, 2) AS spend, count(*) AS entry_count,
    sum(if(is_late, cost, 0))::DECIMAL(25, 2) AS late_spend, count(*) FILTER (is_late) AS late_count
FROM (
    SELECT *, coalesce(cost_amount_actual, 0) AS cost,
        created_at::DATE > last_day(posting_date) AS is_late
    FROM value_entries
)
WHERE entry_type = 0 AND source_no <> ''
GROUP BY 1, 2
