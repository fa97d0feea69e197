SELECT i.company, item_no, entry.vendor_no, entry.vendor_item_no, entry.lead_time_calc,
    entry.last_direct_cost, entry.minimum_order_qty, name AS vendor_name, currency_code,
    payment_terms
FROM (SELECT company, item_no, unnest(vendor_catalog) AS entry FROM item_master) AS i
LEFT JOIN address_cards AS a ON kind = 'vendor' AND a.company = i.company AND code = entry.vendor_no
WHERE entry IS NOT NULL
