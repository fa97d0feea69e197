-- uses: load_lead_times, load_value_entries, load_purchase_orders
WITH lines AS (
    SELECT vendor_no, receipt_no, item_no, sum(qty * cost) AS raw, max(qty) * max(cost) AS once
    FROM (
        SELECT *, try_cast(qty_received AS DECIMAL(15, 2))::DECIMAL(20, 2) AS qty,
            coalesce(try_cast(unit_cost AS DECIMAL(15, 4)), 0) AS cost
        FROM load_lead_times
    )
    WHERE actual_receipt_date BETWEEN DATE '2024-06-18' AND DATE '2025-06-18'
    GROUP BY ALL
),
receipts AS (
    SELECT vendor_no, sum(raw)::DOUBLE AS raw_spend, sum(once)::DOUBLE AS dedup_spend
    FROM lines
    GROUP BY 1
),
ledger AS (
    SELECT source_no AS vendor_no,
        sum(coalesce(try_cast(cost_amount_actual AS DECIMAL(15, 2)), 0))::DECIMAL(25, 2) AS ledger_spend
    FROM load_value_entries
    WHERE posting_date BETWEEN DATE '2024-06-18' AND DATE '2025-06-18'
    GROUP BY 1
),
orders AS (
    SELECT vendor_no,
        sum(try_cast(quantity_received AS DECIMAL(15, 2))::DECIMAL(20, 2)
            * try_cast(unit_cost AS DECIMAL(15, 4)))::DOUBLE AS po_spend
    FROM load_purchase_orders
    WHERE try_cast(quantity_received AS DECIMAL(15, 2)) > 0
        AND order_date BETWEEN DATE '2024-06-18' AND DATE '2025-06-18'
    GROUP BY 1
)
SELECT *, greatest(raw_spend, dedup_spend, ledger_spend, po_spend) AS highest_spend,
    least(raw_spend, dedup_spend, ledger_spend, po_spend) AS lowest_spend
FROM receipts FULL JOIN ledger USING (vendor_no) FULL JOIN orders USING (vendor_no)
WHERE vendor_no <> ''
