-- uses: planner_state_upsert
WITH fields AS (
    SELECT item_no, unit_cost,
        unnest(['item_no', 'description', 'base_uom', 'vendor_no', 'item_category_code',
            'inventory_posting_group', 'purchasing_code', 'unit_cost']) AS field_name,
        translate(coalesce(unnest([item_no, description, base_uom, vendor_no, item_category_code,
            inventory_posting_group, purchasing_code]), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM item_master
    WHERE company = 'MAIN'
),
rules AS (
    SELECT code, label, rule.field_name, rule.operator AS test,
        translate(rule.field_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS wanted,
        CASE WHEN regexp_full_match(wanted, '[+-]?(\d+\.?\d*|\.\d+)') THEN wanted::DECIMAL(38, 18) END
            AS cost
    FROM app_settings
    WHERE kind = 'exclusion_rule' AND rule.is_active
),
matches AS (
    SELECT item_no, min(code) AS code, first(label ORDER BY code) AS label
    FROM fields JOIN rules USING (field_name)
    WHERE CASE
        WHEN field_name = 'unit_cost'
            THEN test = '<' AND unit_cost < cost OR test = '>' AND unit_cost > cost
        WHEN test = '=' THEN text = wanted
        WHEN test = '!=' THEN text <> wanted
        WHEN test = 'contains' THEN contains(text, wanted)
        WHEN test = 'starts_with' THEN starts_with(text, wanted)
        WHEN test = 'in' THEN list_contains([trim(p, ' ') FOR p IN split(wanted, ',')], text)
    END
    GROUP BY 1
)
SELECT item_no, pairs.location_code, ref_no IS NOT NULL OR code IS NOT NULL AS excluded,
    if(ref_no IS NULL, code, 'manual') AS excluded_by, if(ref_no IS NULL, label, notes) AS reason
FROM (SELECT DISTINCT item_no, coalesce(location_code, '') AS location_code FROM item_ledger) AS pairs
LEFT JOIN matches USING (item_no)
LEFT JOIN planner_state_upsert AS saved ON kind = 'item_exclusion' AND saved.excluded
    AND ref_no = item_no AND saved.location_code = pairs.location_code
