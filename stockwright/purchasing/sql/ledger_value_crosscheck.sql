WITH linked AS (
    SELECT m.company, coalesce(m.source_no, '') AS vendor_no, count(DISTINCT m.entry_no) AS moved,
        count(*) FILTER (v.entry_no IS NULL) AS unvalued, sum(cost_amount_actual) AS linked_cost
    FROM item_ledger AS m
    LEFT JOIN value_entries AS v ON v.company = m.company AND item_ledger_entry_no = m.entry_no
    WHERE m.entry_type = 0
    GROUP BY ALL
),
direct AS (
    SELECT v.company, coalesce(v.source_no, '') AS vendor_no,
        count(*) FILTER (m.entry_no IS NULL) AS orphans, sum(cost_amount_actual) AS direct_cost
    FROM value_entries AS v
    LEFT JOIN item_ledger AS m ON v.company = m.company AND item_ledger_entry_no = m.entry_no
    WHERE v.entry_type = 0
    GROUP BY ALL
)
SELECT company, vendor_no, coalesce(moved, 0) AS movements,
    coalesce(unvalued, 0) AS unvalued_movements, coalesce(orphans, 0) AS orphan_values,
    coalesce(linked_cost, 0)::DECIMAL(25, 2) AS linked_spend,
    coalesce(direct_cost, 0)::DECIMAL(25, 2) AS direct_spend,
    (direct_spend - linked_spend)::DECIMAL(25, 2) AS difference
FROM linked FULL JOIN direct USING (company, vendor_no)
