-- uses: deliveries
SELECT vendor_no, n AS line_count, sorted[(50 * n + 99) // 100] AS p50_days,
    sorted[(90 * n + 99) // 100] AS p90_days, sorted[(95 * n + 99) // 100] AS p95_days
FROM (SELECT vendor_no, count(*) AS n, list(taken ORDER BY taken) AS sorted FROM deliveries GROUP BY 1)
