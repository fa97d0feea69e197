-- uses: costed_demand
SELECT item_no, location_code, spend / (182 * 252 / 365) * 252 AS annualized_spend,
    row_number() OVER ranking AS abc_rank,
    (sum(spend) OVER ranking - spend) / nullif(sum(spend) OVER (PARTITION BY location_code), 0)
        AS share_before,
    CASE WHEN round(share_before, 14) < 0.80 THEN 'A' WHEN round(share_before, 14) < 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM costed_demand
WINDOW ranking AS (PARTITION BY location_code ORDER BY spend DESC, item_no)
