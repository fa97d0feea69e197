-- uses: scored_usage, entry_labels
SELECT company, entry_no, item_no, location_code, posting_date, label AS entry_type, document_no,
    if(label = 'Sale', (
        SELECT min(l.order_no) FROM shipment_lines AS l
        WHERE l.order_no <> '' AND l.company = u.company AND l.item_no = u.item_no
            AND shipment_no = document_no
    ), order_no) AS order_no,
    source_no,
    (
        SELECT name FROM address_cards AS a
        WHERE label = 'Sale' AND kind = 'customer' AND a.company = u.company AND code = source_no
    ) AS customer_name,
    used AS quantity, mean AS item_mean, deviation AS item_std_dev,
    (used - mean) / deviation AS z_score, 182 AS lookback_window
FROM scored_usage AS u JOIN entry_labels USING (entry_type)
WHERE is_outlier AND used > mean
