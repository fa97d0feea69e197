-- uses: api_pull_status, api_records, checked_pages
WITH records AS (
    SELECT source_system, pull_date, endpoint, page_id, generate_subscripts(records, 1) AS pos
    FROM checked_pages
)
SELECT source_system, pull_date, feed,
    feed || '_' || source_system || strftime(pull_date, '_%Y_%m_%d.csv')
        || if(unreadable_pages = 0, '', '.partial') AS file_name,
    unreadable_pages = 0 AS complete,
    count(pos) FILTER ((unreadable_pages = 0 OR page_id < first_unreadable_page) AND CASE feed
        WHEN 'Items' THEN (record -> 'Blocked')::VARCHAR = 'false' AND (record ->> 'Type') = 'Inventory'
        WHEN 'QoH' THEN coalesce(c['Variant_Code'], '') = ''
        WHEN 'ILE' THEN d['Posting_Date'] >= pull_date - 1460
        ELSE true
    END) AS row_count
FROM api_pull_status
JOIN (VALUES
    ('locations', 'Locations'), ('customers', 'Customers'), ('item_list', 'Items'), ('sku', 'QoH'),
    ('item_ledger', 'ILE')
) AS feeds (endpoint, feed) USING (endpoint)
LEFT JOIN records USING (source_system, pull_date, endpoint)
LEFT JOIN api_records USING (source_system, pull_date, endpoint, page_id, pos)
GROUP BY 1, 2, 3, 4, 5
