-- uses: api_records, api_pull_status
SELECT source_system, c['Item_No'] AS item_no, coalesce(c['Location_Code'], '') AS location_code,
    pull_date, last(coalesce(n['Inventory'], 0) ORDER BY page_id, pos) AS qty_on_hand
FROM api_records
JOIN (
    SELECT source_system, max(pull_date) AS pull_date FROM api_pull_status
    WHERE endpoint = 'sku' AND unreadable_pages = 0
    GROUP BY 1
) USING (source_system, pull_date)
WHERE endpoint = 'sku' AND coalesce(c['Variant_Code'], '') = '' AND c['Item_No'] <> ''
GROUP BY ALL
