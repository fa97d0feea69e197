SELECT item_no, count(*) AS sale_count, count(DISTINCT source_no) AS customer_count,
    count(DISTINCT source_no) FILTER (posting_date BETWEEN DATE '2024-06-18' AND DATE '2025-06-18')
        AS customer_count_12m
FROM item_ledger
WHERE entry_type = 1 AND quantity < 0 AND source_no <> ''
GROUP BY 1
