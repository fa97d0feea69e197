WITH months AS (
    SELECT item_no, coalesce(location_code, '') AS location_code, month(posting_date) AS month,
        sum(-quantity) AS used
    FROM item_ledger
    WHERE entry_type IN (1, 5, 7) AND posting_date BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
    GROUP BY 1, 2, 3
)
SELECT item_no, location_code, sum(used) / 12 AS monthly_mean,
    stddev_pop(coalesce(used, 0)) AS monthly_std,
    CASE WHEN monthly_mean > 0 THEN monthly_std / monthly_mean END AS cov,
    CASE WHEN round(cov, 13) <= 0.5 THEN 'X' WHEN round(cov, 13) <= 1 THEN 'Y' ELSE 'Z' END
        AS xyz_class
FROM (SELECT DISTINCT item_no, location_code, unnest(range(1, 13)) AS month FROM months)
LEFT JOIN months USING (item_no, location_code, month)
GROUP BY 1, 2
