SELECT r.company, r.entry_no, r.item_no, r.source_no, r.created_at, quantity,
    coalesce(sum(v.invoiced_quantity), 0)::DECIMAL(25, 2) AS invoiced_qty,
    coalesce(sum(cost_amount_actual), 0)::DECIMAL(25, 2) AS invoiced_cost,
    min(v.created_at) AS first_invoiced_at,
    (quantity - invoiced_qty)::DECIMAL(25, 2) AS qty_not_invoiced
FROM item_ledger AS r
LEFT JOIN value_entries AS v ON v.company = r.company AND item_ledger_entry_no = r.entry_no
    AND v.invoiced_quantity > 0
    AND v.created_at BETWEEN r.created_at AND r.created_at + INTERVAL 60 DAY
WHERE r.entry_type = 0 AND quantity > 0
GROUP BY 1, 2, 3, 4, 5, 6
