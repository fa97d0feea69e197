-- uses: costed_demand
WITH items AS (
    SELECT item_no, coalesce(sum(spend), 0) AS spend
    FROM costed_demand FULL JOIN (FROM item_master WHERE company = 'MAIN') USING (item_no)
    GROUP BY 1
)
SELECT item_no, spend / (182 * 252 / 365) * 252 AS annualized_spend,
    row_number() OVER ranking AS abc_rank,
    (sum(spend) OVER ranking - spend) / nullif(sum(spend) OVER (), 0) AS share_before,
    CASE WHEN round(share_before, 14) < 0.80 THEN 'A' WHEN round(share_before, 14) < 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM items
WINDOW ranking AS (ORDER BY spend DESC, item_no)
