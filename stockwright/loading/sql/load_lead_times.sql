-- uses: loaded_records, load_item_ledger
SELECT row_no, t['itemno'] AS item_no, t['vendorno'] AS vendor_no,
    coalesce(t['receiptno'], '') AS receipt_no,
    coalesce(t['pono'], '') AS po_no,
    coalesce(nullif(t['locationcode'], ''), (
        SELECT min(e.location_code) FROM load_item_ledger AS e
        WHERE starts_with(e.file_name, 'ILE_MAIN_') AND e.entry_type = 'Purchase'
            AND e.location_code <> '' AND e.item_no = t['itemno']
            AND e.document_no = coalesce(t['receiptno'], '')
    )) AS location_code,
    d['orderdate'] AS order_date,
    d['promisedreceiptdate'] AS promised_receipt_date,
    d['actualreceiptdate'] AS actual_receipt_date,
    try_cast(trunc(n['actualleadtimedays']) AS BIGINT) AS actual_days,
    if(t['promisedleadtimedays'] <> '', coalesce(n['promisedleadtimedays'], 0), NULL)
        AS promised_days,
    if(t['daysvariance'] <> '', coalesce(n['daysvariance'], 0), NULL) AS days_variance,
    if(t['ontime'] <> '', f['ontime'], NULL) AS on_time,
    coalesce(n['qtyreceived'], 0) AS qty_received,
    coalesce(n['unitcost'], 0) AS unit_cost
FROM loaded_records
WHERE feed = 'ObservedLT' AND reason IS NULL
