WITH RECURSIVE remaining AS (
    SELECT item_no, coalesce(location_code, '') AS location_code, 0 AS rounds,
        (-quantity * 100)::HUGEINT AS x
    FROM item_ledger
    WHERE entry_type IN (1, 5, 7)
    UNION ALL
    SELECT item_no, location_code, rounds + 1, x
    FROM (
        SELECT *, count(*) OVER g AS n, sum(x) OVER g AS s, sum(x * x) OVER g AS q,
            (n * x - s) * (n * x - s) * (n - 1) > 4 * n * (n * q - s * s) AS is_outlier
        FROM remaining
        WINDOW g AS (PARTITION BY item_no, location_code)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY item_no, location_code) AND NOT is_outlier
)
SELECT item_no, location_code, rounds, count(*) AS kept_count,
    max(count(*)) OVER g - count(*) AS removed_count,
    (sum(x)::BIGINT * 0.01)::DECIMAL(25, 2) AS kept_qty,
    (min(x)::BIGINT * 0.01)::DECIMAL(15, 2) AS min_usage,
    (max(x)::BIGINT * 0.01)::DECIMAL(15, 2) AS max_usage
FROM remaining
GROUP BY 1, 2, 3
WINDOW g AS (PARTITION BY item_no, location_code)
QUALIFY rounds = max(rounds) OVER g
