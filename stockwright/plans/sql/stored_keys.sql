-- uses: loaded_records
-- What tells the rows of each stored table apart, for each accepted record.
SELECT feed, company,
    CASE feed
        WHEN 'Items' THEN [t['itemno']]
        WHEN 'QoH' THEN [t['itemno'], coalesce(t['locationcode'], '')]
        WHEN 'ItemVendor' THEN [t['itemno'], t['vendorno']]
        WHEN 'Customers' THEN [t['customerno']]
        WHEN 'Vendors' THEN [t['vendorno']]
        WHEN 'Locations' THEN [t['code']]
        ELSE [file_name, row_no::VARCHAR]
    END AS row_key
FROM loaded_records
WHERE reason IS NULL
UNION ALL
SELECT 'Locations', company, [t['locationcode']]
FROM loaded_records
WHERE reason IS NULL AND feed = 'ILE' AND t['locationcode'] <> ''
