WITH orders AS (
    SELECT * FROM purchase_headers WHERE stage = 'archive' AND document_type = 1
    QUALIFY row_number() OVER (
        PARTITION BY company, document_no ORDER BY occurrence DESC, version_no DESC) = 1
),
lines AS (SELECT * FROM purchase_lines WHERE line_type = 2 AND quantity > 0 AND item_no <> ''),
ordered_items AS (
    SELECT company, document_no AS po_no, occurrence, version_no, vendor_no, order_date, item_no,
        coalesce(sum(quantity), 0) AS ordered
    FROM orders
    LEFT JOIN lines USING (document_no, company, stage, document_type, occurrence, version_no)
    GROUP BY ALL
),
received_items AS (
    SELECT company, order_no AS po_no, item_no, sum(quantity) AS received
    FROM lines
    JOIN purchase_headers USING (document_no, company, stage, document_type, occurrence, version_no)
    WHERE stage = 'receipt'
    GROUP BY ALL
)
SELECT company, po_no, occurrence, version_no, vendor_no, order_date,
    sum(ordered)::DECIMAL(25, 2) AS ordered_qty,
    sum(least(ordered, coalesce(received, 0)))::DECIMAL(25, 2) AS filled_qty,
    100 * filled_qty / nullif(ordered_qty, 0) AS fill_pct
FROM ordered_items LEFT JOIN received_items USING (company, po_no, item_no)
GROUP BY 1, 2, 3, 4, 5, 6
