-- uses: backlog_refresh, current_records
WITH demand AS (
    SELECT source_system, item_no, location_code,
        sum(outstanding_quantity::DECIMAL(28, 8)) AS wanted, max(qty_on_hand) AS qty_on_hand
    FROM backlog_refresh
    WHERE item_no <> ''
    GROUP BY ALL
),
supply AS (
    SELECT source_system, c['No'] AS item_no, coalesce(c['Location_Code'], '') AS location_code,
        coalesce(c['Document_No'], '') AS po_number, d['Expected_Receipt_Date'] AS po_due_date,
        sum(n['Outstanding_Quantity']::DECIMAL(28, 8)) OVER same_stock AS incoming
    FROM current_records
    WHERE endpoint = 'purchase_lines' AND c['Document_Type'] = 'Order'
        AND n['Outstanding_Quantity'] > 0
    WINDOW same_stock AS (PARTITION BY source_system, item_no, location_code)
    QUALIFY row_number() OVER (same_stock ORDER BY po_due_date NULLS LAST, po_number) = 1
)
SELECT source_system, item_no, location_code, wanted::DOUBLE AS total_demand, qty_on_hand,
    coalesce(incoming, 0)::DOUBLE AS total_po,
    greatest(wanted - qty_on_hand::DECIMAL(28, 8) - coalesce(incoming, 0), 0)::DOUBLE AS shortage,
    po_number, po_due_date, (po_due_date < DATE '2025-06-18') IS TRUE AS po_late
FROM demand LEFT JOIN supply USING (source_system, item_no, location_code)
