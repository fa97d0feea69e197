-- uses: loaded_records, stored_keys
SELECT wanted.feed, folder, file_name, count(row_no) AS rows_read, count(reason) AS rows_rejected,
    (
        SELECT count(DISTINCT row_key) FROM stored_keys AS k
        WHERE k.company = 'MAIN' AND k.feed = wanted.feed
    ) AS rows_stored
FROM unnest(['Items', 'ILE', 'ValueEntry', 'PO', 'QoH', 'Locations', 'Customers', 'Vendors',
    'ItemVendor', 'ReturnReceipts', 'ObservedLT', 'SalesLines']) AS wanted (feed)
LEFT JOIN loaded_records AS r ON r.feed = wanted.feed AND company = 'MAIN'
GROUP BY 1, 2, 3
