-- uses: loaded_records
SELECT row_no, company, t['shipmentno'] AS shipment_no,
    coalesce(t['sono'], '') AS so_no,
    coalesce(t['lineno'], '') AS line_no,
    coalesce(t['customerno'], '') AS customer_no,
    t['itemno'] AS item_no,
    coalesce(t['description'], '') AS description,
    coalesce(t['locationcode'], '') AS location_code,
    coalesce(n['quantity'], 0) AS quantity,
    coalesce(n['unitprice'], 0) AS unit_price,
    coalesce(n['linediscountpct'], 0) AS line_discount_pct,
    coalesce(n['amount'], 0) AS amount,
    d['shipmentdate'] AS shipment_date,
    coalesce(t['itemcategorycode'], '') AS item_category_code,
    f['dropshipment'] IS TRUE AS drop_shipment
FROM loaded_records
WHERE feed = 'SalesLines' AND reason IS NULL
