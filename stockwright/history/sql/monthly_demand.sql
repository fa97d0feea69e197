-- uses: entry_labels
SELECT item_no, coalesce(location_code, '') AS location_code,
    strftime(posting_date, '%Y-%m') AS year_month,
    coalesce(label, entry_type::VARCHAR) AS entry_type, sum(quantity)::DECIMAL(25, 2) AS qty_signed,
    sum(abs(quantity))::DECIMAL(25, 2) AS qty_abs, count(*) AS txn_count
FROM item_ledger LEFT JOIN entry_labels USING (entry_type)
GROUP BY 1, 2, 3, 4
