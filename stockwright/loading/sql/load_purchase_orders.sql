-- uses: loaded_records
SELECT row_no, t['pono'] AS po_no,
    coalesce(t['lineno'], '') AS line_no,
    coalesce(t['vendorno'], '') AS vendor_no,
    coalesce(t['vendorname'], '') AS vendor_name,
    d['orderdate'] AS order_date,
    d['expectedreceiptdate'] AS expected_receipt_date,
    coalesce(t['status'], '') AS status,
    coalesce(t['locationcode'], '') AS location_code,
    f['completelyreceived'] IS TRUE AS completely_received,
    coalesce(t['itemno'], '') AS item_no,
    coalesce(t['description'], '') AS description,
    coalesce(n['quantity'], 0) AS quantity,
    coalesce(n['quantityreceived'], 0) AS quantity_received,
    coalesce(n['outstandingquantity'], 0) AS outstanding_quantity,
    coalesce(n['unitcost'], 0) AS unit_cost,
    f['islate'] IS TRUE AS is_late,
    coalesce(n['dayslate'], 0) AS days_late,
    f['unconfirmed'] IS TRUE AS unconfirmed,
    coalesce(n['qtyrni'], 0) AS qty_rni,
    coalesce(n['rnivalue'], 0) AS rni_value,
    f['dropshipment'] IS TRUE AS drop_shipment,
    nullif(t['purchasercode'], '') AS purchaser_code
FROM loaded_records
WHERE feed = 'PO' AND reason IS NULL
