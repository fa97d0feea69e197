-- uses: backlog_refresh, api_pull_status
SELECT source_system, status, pull_date, count(*) AS line_count,
    count(*) FILTER (salesperson <> '') AS lines_with_salesperson,
    sum(outstanding_amount)::DECIMAL(25, 2) AS outstanding_amount
FROM backlog_refresh JOIN api_pull_status USING (source_system)
WHERE is_current AND endpoint = 'sales_lines'
GROUP BY 1, 2, 3
