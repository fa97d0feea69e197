WITH RECURSIVE uses AS (
    SELECT DISTINCT made.item_no AS product_no, used.item_no AS component_no
    FROM item_ledger AS made JOIN item_ledger AS used USING (company, order_type, order_no)
    WHERE order_no <> '' AND made.entry_type IN (6, 8) AND used.entry_type IN (5, 7)
        AND made.item_no <> used.item_no
),
reached (product_no, component_no, depth) USING KEY (product_no, component_no) AS (
    SELECT *, 1 FROM uses
    UNION ALL
    SELECT DISTINCT r.product_no, u.component_no, r.depth + 1
    FROM reached AS r
    JOIN uses AS u ON u.product_no = r.component_no
    ANTI JOIN recurring.reached AS seen
        ON seen.product_no = r.product_no AND seen.component_no = u.component_no
)
SELECT *, component_no NOT IN (SELECT product_no FROM uses) AS is_leaf
FROM reached
WHERE product_no <> component_no
