-- uses: backlog_refresh, current_records
WITH supply AS (
    SELECT source_system, c['No'] AS item_no, coalesce(c['Location_Code'], '') AS location_code,
        d['Expected_Receipt_Date'] AS due,
        sum(n['Outstanding_Quantity']::DECIMAL(28, 8))
            OVER (PARTITION BY source_system, item_no, location_code ORDER BY due) AS arrived
    FROM current_records
    WHERE endpoint = 'purchase_lines' AND c['Document_Type'] = 'Order'
        AND n['Outstanding_Quantity'] > 0 AND due IS NOT NULL
),
waiting AS (
    SELECT source_system, document_no, line_no, outstanding_amount, shipment_date,
        min(due) AS first_due, max(due) AS last_due,
        min(due) FILTER (
            arrived + greatest(qty_on_hand, 0)::DECIMAL(28, 8) >= outstanding_quantity::DECIMAL(28, 8)
        ) AS covered_on
    FROM backlog_refresh LEFT JOIN supply USING (source_system, item_no, location_code)
    WHERE status = 'On PO'
    GROUP BY ALL
)
SELECT source_system, document_no, count(*) AS lines_on_po,
    sum(outstanding_amount)::DECIMAL(25, 2) AS on_po_amount, min(first_due) AS earliest_po_due,
    max(coalesce(covered_on, last_due)) AS latest_po_due,
    count(*) FILTER (first_due < DATE '2025-06-18') AS lines_po_late,
    count(*) FILTER (covered_on IS NULL) AS lines_uncovered,
    sum(if(
        covered_on IS NULL OR first_due < DATE '2025-06-18' OR covered_on > shipment_date,
        outstanding_amount, 0
    ))::DECIMAL(25, 2) AS at_risk_amount
FROM waiting
GROUP BY 1, 2
