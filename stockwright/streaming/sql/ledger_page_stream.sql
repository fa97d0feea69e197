-- uses: api_records
SELECT source_system, try_cast(c['Entry_No'] AS BIGINT) AS entry_no,
    d['Posting_Date'] AS posting_date, coalesce(c['Entry_Type'], '') AS entry_type,
    coalesce(c['Document_No'], '') AS document_no, c['Item_No'] AS item_no,
    coalesce(c['Location_Code'], '') AS location_code, coalesce(c['Source_No'], '') AS source_no,
    coalesce(n['Quantity'], 0) AS quantity, coalesce(n['Remaining_Quantity'], 0) AS remaining_quantity
FROM api_records
WHERE endpoint = 'item_ledger' AND json_type(record, '$.Entry_No') IN ('BIGINT', 'UBIGINT')
    AND item_no <> '' AND posting_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_system, entry_no ORDER BY page_id DESC, pos DESC) = 1
