SELECT company, entry_no, vendor_no, posting_date, due_date, document_no, description, amount,
    remaining_amount, is_open
FROM vendor_ledger
WHERE document_type = 2 AND posting_date >= DATE '2023-06-18'
