-- uses: loaded_records, entry_labels
SELECT file_name, row_no, coalesce(t['companysource'], company) AS company_source,
    stamp AS batch_date,
    coalesce(t['entryno'], '') AS entry_no,
    d['postingdate'] AS posting_date,
    coalesce(label, t['entrytype'], '') AS entry_type,
    coalesce(t['documentno'], '') AS document_no,
    t['itemno'] AS item_no,
    coalesce(t['description'], '') AS description,
    coalesce(t['locationcode'], '') AS location_code,
    coalesce(n['quantity'], 0) AS quantity,
    coalesce(n['invoicedquantity'], 0) AS invoiced_quantity,
    coalesce(n['remainingquantity'], 0) AS remaining_quantity,
    coalesce(t['sourceno'], '') AS source_no,
    coalesce(t['sourcetype'], '') AS source_type,
    f['dropshipment'] IS TRUE AS drop_shipment,
    coalesce(t['ordertype'], '') AS order_type,
    coalesce(t['orderno'], '') AS order_no,
    coalesce(t['branchcode'], '') AS branch_code
FROM loaded_records LEFT JOIN entry_labels ON t['entrytype'] = entry_labels.entry_type::VARCHAR
WHERE feed = 'ILE' AND reason IS NULL
