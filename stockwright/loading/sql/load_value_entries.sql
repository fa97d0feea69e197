-- uses: loaded_records
SELECT file_name, row_no, coalesce(t['companysource'], company) AS company_source,
    stamp AS batch_date,
    coalesce(t['entryno'], '') AS entry_no,
    coalesce(t['ileentryno'], '') AS ile_entry_no,
    d['postingdate'] AS posting_date,
    'Purchase' AS entry_type,
    t['itemno'] AS item_no,
    coalesce(t['documentno'], '') AS document_no,
    coalesce(t['description'], '') AS description,
    coalesce(t['locationcode'], '') AS location_code,
    coalesce(t['sourceno'], '') AS source_no,
    coalesce(t['sourcetype'], '') AS source_type,
    coalesce(n['invoicedquantity'], 0) AS invoiced_quantity,
    coalesce(n['valuedquantity'], 0) AS valued_quantity,
    coalesce(n['costamountactual'], 0) AS cost_amount_actual,
    coalesce(n['costamountexpected'], 0) AS cost_amount_expected,
    coalesce(n['salesamountactual'], 0) AS sales_amount_actual,
    coalesce(n['salesamountexpected'], 0) AS sales_amount_expected,
    coalesce(n['costperunit'], 0) AS cost_per_unit,
    coalesce(n['costpostedtogl'], 0) AS cost_posted_to_gl,
    coalesce(t['branchcode'], '') AS branch_code
FROM loaded_records
WHERE feed = 'ValueEntry' AND reason IS NULL
