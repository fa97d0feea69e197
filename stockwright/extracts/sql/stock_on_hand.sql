SELECT company, item_no, coalesce(location_code, '') AS location_code,
    sum(quantity)::DECIMAL(25, 2) AS qty_on_hand
FROM item_ledger
GROUP BY 1, 2, 3
HAVING sum(quantity) <> 0
