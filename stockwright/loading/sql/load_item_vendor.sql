-- uses: loaded_records
SELECT t['itemno'] AS item_no, t['vendorno'] AS vendor_no,
    coalesce(t['vendoritemno'], '') AS vendor_item_no,
    coalesce(t['vendorleadtime'], '') AS vendor_lead_time,
    coalesce(n['lastunitcost'], 0) AS last_unit_cost,
    coalesce(n['minorderqty'], 0) AS min_order_qty
FROM loaded_records
WHERE feed = 'ItemVendor' AND reason IS NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY item_no, vendor_no)
