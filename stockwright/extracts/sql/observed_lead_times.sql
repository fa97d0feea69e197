WITH archived AS (
    SELECT * FROM purchase_headers WHERE stage = 'archive'
    QUALIFY occurrence = max(occurrence) OVER (PARTITION BY company, document_no)
)
SELECT DISTINCT r.company, r.document_no AS receipt_no, r.order_no AS po_no, l.item_no, r.vendor_no,
    r.posting_date AS receipt_date, a.order_date, a.expected_receipt_date, a.requested_receipt_date,
    o.expected_receipt_date AS line_expected_date,
    list_filter(
        [a.expected_receipt_date, a.requested_receipt_date], lambda day: day >= a.order_date
    )[1] AS promised_date,
    (receipt_date - a.order_date)::INT AS actual_days,
    (promised_date - a.order_date)::INT AS promised_days,
    (receipt_date - promised_date)::INT AS days_variance,
    days_variance <= 0 AS on_time, l.quantity AS qty_received, l.direct_unit_cost AS unit_cost
FROM purchase_lines AS l
JOIN purchase_headers AS r USING (document_no, company, stage, document_type, occurrence, version_no)
JOIN archived AS a ON a.company = r.company AND a.document_no = r.order_no AND a.document_type = 1
LEFT JOIN purchase_lines AS o ON o.stage = 'archive' AND o.company = a.company
    AND o.document_no = a.document_no AND o.occurrence = a.occurrence AND o.item_no = l.item_no
WHERE l.stage = 'receipt' AND l.line_type = 2 AND l.quantity > 0 AND r.order_no <> ''
    AND r.posting_date >= DATE '2023-06-18' AND r.posting_date - a.order_date BETWEEN 1 AND 365
