SELECT company, document_no AS po_no, occurrence, version_no, line_no, vendor_no, vendor_name,
    order_date, h.expected_receipt_date, status, h.location_code, purchaser_code, item_no,
    description, quantity, quantity_received, outstanding_quantity, completely_received,
    drop_shipment,
    CASE WHEN direct_unit_cost <> 0 THEN direct_unit_cost ELSE coalesce(unit_cost_lcy, 0) END
        AS unit_cost,
    CASE
        WHEN h.expected_receipt_date >= order_date THEN h.expected_receipt_date
        WHEN requested_receipt_date >= order_date THEN requested_receipt_date
    END AS promised_date,
    (promised_date < DATE '2025-06-18' AND outstanding_quantity > 0) IS TRUE AS is_late,
    greatest(DATE '2025-06-18' - promised_date, 0)::INT AS days_late,
    vendor_order_no IS NULL OR trim(vendor_order_no, ' ') = '' AS unconfirmed,
    (quantity_received - quantity_invoiced)::DECIMAL(25, 2) AS qty_rni,
    (qty_rni * direct_unit_cost)::DOUBLE AS rni_value
FROM purchase_lines
JOIN purchase_headers AS h USING (document_no, company, stage, document_type, occurrence, version_no)
WHERE stage = 'open' AND document_type = 1 AND line_type = 2 AND order_date >= DATE '2023-06-18'
