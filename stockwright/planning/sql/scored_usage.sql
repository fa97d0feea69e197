-- The lookback's usage entries, tested against their group in whole hundredths.
SELECT * REPLACE (coalesce(location_code, '') AS location_code), -quantity AS used,
    avg(-quantity) OVER same_stock AS mean, stddev_samp(quantity) OVER same_stock AS deviation,
    count(*) OVER same_stock AS n, sum(x) OVER same_stock AS s, sum(x * x) OVER same_stock AS q,
    (n * x - s) * (n * x - s) * (n - 1) > 4 * n * (n * q - s * s) AS is_outlier
FROM (SELECT *, (-quantity * 100)::HUGEINT AS x FROM item_ledger)
WHERE entry_type IN (1, 5, 7) AND posting_date BETWEEN DATE '2024-12-18' AND DATE '2025-06-18'
WINDOW same_stock AS (PARTITION BY item_no, coalesce(location_code, ''))
