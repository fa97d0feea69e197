SELECT company, document_no AS return_no, line_no, vendor_no, posting_date,
    order_no AS return_order_no, item_no, description, quantity, direct_unit_cost AS unit_cost,
    return_reason
FROM purchase_lines
JOIN purchase_headers USING (document_no, company, stage, document_type, occurrence, version_no)
WHERE stage = 'return' AND line_type = 2 AND quantity > 0 AND posting_date >= DATE '2023-06-18'
