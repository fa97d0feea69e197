-- uses: loaded_records, load_items
SELECT t['itemno'] AS item_no, coalesce(t['locationcode'], '') AS location_code,
    coalesce(n['qtyonhand'], 0) AS qty_on_hand,
    CASE WHEN t['itemno'] IN (SELECT i.item_no FROM load_items AS i WHERE store = 'live')
        THEN first_value(qty_on_hand) OVER (PARTITION BY item_no ORDER BY row_no DESC)
    END AS item_qty_on_hand
FROM loaded_records
WHERE feed = 'QoH' AND reason IS NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY item_no, location_code)
