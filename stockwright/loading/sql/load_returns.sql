-- uses: loaded_records
SELECT row_no, t['returnreceiptno'] AS return_no,
    coalesce(t['vendorno'], '') AS vendor_no,
    d['postingdate'] AS posting_date,
    coalesce(t['returnorderno'], '') AS return_order_no,
    coalesce(t['itemno'], '') AS item_no,
    coalesce(t['description'], '') AS description,
    coalesce(n['quantity'], 0) AS quantity,
    coalesce(n['unitcost'], 0) AS unit_cost,
    coalesce(t['returnreason'], '') AS return_reason
FROM loaded_records
WHERE feed = 'ReturnReceipts' AND reason IS NULL
