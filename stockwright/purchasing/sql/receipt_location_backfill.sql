-- uses: observed_lead_times
SELECT r.company, receipt_no, r.item_no, min(location_code) AS location_code,
    count(DISTINCT location_code) AS candidate_count
FROM observed_lead_times AS r
LEFT JOIN item_ledger AS m ON entry_type = 0 AND location_code <> '' AND m.company = r.company
    AND m.item_no = r.item_no AND document_no = receipt_no
WHERE r.item_no <> ''
GROUP BY 1, 2, 3
