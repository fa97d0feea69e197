SELECT company, entry_no, posting_date, item_no, item_ledger_entry_no, entry_type, document_no,
    description, location_code, invoiced_quantity, valued_quantity, cost_amount_actual,
    cost_amount_expected, sales_amount_actual, sales_amount_expected, cost_per_unit, source_no,
    source_type, branch_code
FROM value_entries
WHERE company <> 'MAIN' OR posting_date >= DATE '2021-06-18'
