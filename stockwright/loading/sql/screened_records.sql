-- uses: export_records
SELECT * EXCLUDE (required),
    CASE
        WHEN len(list_filter(required, lambda name: coalesce(t[name], '') = '')) > 0
            THEN 'missing_key'
        WHEN feed IN ('ILE', 'ValueEntry') AND d['postingdate'] IS NULL THEN 'bad_date'
        WHEN feed = 'ValueEntry' AND lower(coalesce(t['entrytype'], '')) NOT IN ('0', 'purchase')
            THEN 'not_purchase'
        WHEN feed = 'ObservedLT' AND coalesce(n['actualleadtimedays'], 0) <= 0 THEN 'bad_lead_time'
    END AS reason
FROM export_records
JOIN (VALUES
    ('Items', ['itemno']), ('ILE', ['itemno']), ('ValueEntry', ['itemno']), ('PO', ['pono']),
    ('QoH', ['itemno']), ('Locations', ['code']), ('Customers', ['customerno']),
    ('Vendors', ['vendorno']), ('ItemVendor', ['itemno', 'vendorno']),
    ('ReturnReceipts', ['returnreceiptno']), ('ObservedLT', ['itemno', 'vendorno']),
    ('SalesLines', ['itemno', 'shipmentno'])
) AS rules (feed, required) USING (feed)
