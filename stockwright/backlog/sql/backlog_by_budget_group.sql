-- uses: backlog_refresh
SELECT coalesce(budget_group, 'Unmapped') AS budget_group, status, count(*) AS line_count,
    count(DISTINCT (source_system, document_no)) AS order_count,
    sum(outstanding_amount)::DECIMAL(25, 2) AS outstanding_amount,
    sum(if(shipment_date < DATE '2025-06-18', outstanding_amount, 0))::DECIMAL(25, 2) AS late_amount
FROM backlog_refresh LEFT JOIN app_settings ON kind = 'budget_map' AND code = location_code
GROUP BY 1, 2
