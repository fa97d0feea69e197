-- The months that are forecast, with their outcome and the month before them.
WITH months AS (
    SELECT item_no, strftime(posting_date, '%Y-%m') AS month, sum(-quantity) AS used
    FROM item_ledger
    WHERE entry_type IN (1, 5, 7)
    GROUP BY ALL
)
SELECT item_no, year_month, sum(if(month = year_month, used, 0))::DECIMAL(25, 2) AS actual_qty,
    sum(if(month = '2025-02', used, 0))::DECIMAL(25, 2) AS naive_qty
FROM (SELECT *, unnest(['2025-03', '2025-04', '2025-05']) AS year_month FROM months)
GROUP BY 1, 2
HAVING min(month) < '2025-03'
