-- uses: extract_items, extract_item_ledger, extract_value_entries, purchase_order_lines
-- uses: vendor_invoices, stock_on_hand, extract_address_cards, item_vendor_catalog, vendor_returns
-- uses: observed_lead_times, shipment_net_amounts
WITH exported AS (
    SELECT company, 'Items' AS feed FROM extract_items
    UNION ALL SELECT company, 'ILE' FROM extract_item_ledger
    UNION ALL SELECT company, 'ValueEntry' FROM extract_value_entries
    UNION ALL SELECT company, 'PO' FROM purchase_order_lines
    UNION ALL SELECT company, 'VendorLedger' FROM vendor_invoices
    UNION ALL SELECT company, 'QoH' FROM stock_on_hand
    UNION ALL SELECT company, upper(kind[1]) || kind[2:] || 's' FROM extract_address_cards
    UNION ALL SELECT company, 'ItemVendor' FROM item_vendor_catalog
    UNION ALL SELECT company, 'ReturnReceipts' FROM vendor_returns
    UNION ALL SELECT company, 'ObservedLT' FROM observed_lead_times
    UNION ALL SELECT company, 'SalesLines' FROM shipment_net_amounts
),
requested AS (
    SELECT company, unnest(['Items', 'ILE', 'ValueEntry', 'PO', 'VendorLedger', 'QoH', 'Locations',
        'Customers', 'Vendors', 'ItemVendor', 'ReturnReceipts', 'ObservedLT', 'SalesLines']) AS feed
    FROM (VALUES ('MAIN'), ('ALDER'), ('BIRCH'), ('CEDAR')) AS companies (company)
)
SELECT company, feed, feed || '_' || company || '_20250618.csv' AS file_name,
    count(exported.feed) AS row_count
FROM requested LEFT JOIN exported USING (company, feed)
GROUP BY 1, 2
