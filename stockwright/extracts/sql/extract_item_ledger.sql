-- uses: entry_labels
SELECT company, entry_no, posting_date, coalesce(label, entry_type::VARCHAR) AS entry_type,
    document_type, document_no, document_line_no, item_no, description, location_code, quantity,
    invoiced_quantity, remaining_quantity, source_no, source_type, drop_shipment, order_type,
    order_no, variant_code, branch_code
FROM item_ledger LEFT JOIN entry_labels USING (entry_type)
WHERE company <> 'MAIN' OR posting_date >= DATE '2021-06-18'
