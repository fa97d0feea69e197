-- uses: extract_items, extract_item_ledger, extract_value_entries, purchase_order_lines, stock_on_hand
WITH exported AS (
    SELECT 'Items' AS feed, company, [item_no] AS codes, NULL AS control FROM extract_items
    UNION ALL SELECT 'ILE', company, [item_no, location_code], quantity FROM extract_item_ledger
    UNION ALL SELECT 'ValueEntry', company, [item_no], cost_amount_actual FROM extract_value_entries
        WHERE entry_type = 0
    UNION ALL SELECT 'PO', company, [po_no], outstanding_quantity FROM purchase_order_lines
    UNION ALL SELECT 'QoH', company, [item_no, location_code], NULL FROM stock_on_hand
    UNION ALL SELECT 'Locations', company, [code], NULL FROM address_cards WHERE kind = 'location'
),
accepted AS (
    SELECT feed, [trim(code, E' \t\n\r\f' || chr(11)) FOR code IN codes] AS row_key, control
    FROM exported
    WHERE row_key[1] <> '' AND (company = 'MAIN'
        OR company IN ('ALDER', 'BIRCH', 'CEDAR') AND feed IN ('Items', 'ILE', 'ValueEntry'))
),
loaded AS (
    SELECT * FROM accepted
    UNION ALL SELECT 'Locations', row_key[2:], NULL FROM accepted WHERE feed = 'ILE' AND row_key[2] <> ''
)
SELECT feed, if(is_keyed, count(DISTINCT row_key), count(row_key)) AS row_count,
    if(is_keyed, NULL, coalesce(sum(control), 0))::DOUBLE AS control_total
FROM (VALUES
    ('Items', true), ('ILE', false), ('ValueEntry', false), ('PO', false), ('QoH', true),
    ('Locations', true)
) AS feeds (feed, is_keyed)
LEFT JOIN loaded USING (feed)
GROUP BY feed, is_keyed
