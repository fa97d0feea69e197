WITH months AS (
    SELECT item_no, date_trunc('month', posting_date) AS month, sum(-quantity) AS used,
        sum(if(company = 'MAIN', -quantity, 0)) AS live
    FROM item_ledger
    WHERE entry_type IN (1, 5, 7)
    GROUP BY ALL
)
SELECT item_no, strftime(m.month, '%Y-%m') AS year_month, m.live::DECIMAL(25, 2) AS live_qty,
    (m.used - m.live)::DECIMAL(25, 2) AS legacy_qty,
    (sum(e.used) FILTER (date_diff('month', e.month, m.month) BETWEEN 0 AND 11))::DECIMAL(25, 2)
        AS trailing_12m_qty,
    (sum(e.used) FILTER (date_diff('month', e.month, m.month) = 12))::DECIMAL(25, 2)
        AS prior_year_qty
FROM months AS m JOIN months AS e USING (item_no)
GROUP BY ALL
