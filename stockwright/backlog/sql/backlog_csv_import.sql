-- uses: export_records
SELECT company AS source_system, t['documentno'] AS document_no,
    try_cast(trunc(coalesce(n['lineno'], 0)) AS INT) AS line_no,
    coalesce(t['selltocustomerno'], '') AS customer_no,
    coalesce(t['locationcode'], '') AS location_code,
    coalesce(t['branchname'], '') AS branch_name,
    coalesce(t['salesperson'], '') AS salesperson,
    coalesce(t['buyername'], '') AS buyer_name,
    coalesce(t['vendorno'], '') AS vendor_no,
    coalesce(t['vendorname'], '') AS vendor_name,
    coalesce(t['no'], '') AS item_no,
    coalesce(t['description'], '') AS description,
    coalesce(n['quantity'], 0) AS quantity,
    n['outstandingquantity'] AS outstanding_quantity,
    coalesce(t['unitofmeasurecode'], '') AS uom,
    coalesce(n['outstandingamount'], 0) AS outstanding_amount,
    d['shipmentdate'] AS shipment_date,
    d['orderdate'] AS order_date,
    coalesce(n['quantityonhand'], 0) AS qty_on_hand,
    CASE WHEN qty_on_hand >= outstanding_quantity THEN 'In Stock; Ship'
        WHEN n['onpo'] > 0 THEN 'On PO' ELSE 'Needs PO'
    END AS status,
    f['isds'] IS TRUE AS is_drop_ship
FROM export_records
WHERE feed = 'OpenOrders' AND chosen AND document_no <> '' AND outstanding_quantity > 0
QUALIFY row_no = max(row_no) OVER (PARTITION BY company, document_no, line_no)
