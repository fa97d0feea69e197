-- uses: observed_lead_times
SELECT company, item_no, vendor_no, receipt_no, max(actual_days) AS taken,
    max(promised_days) AS promised
FROM observed_lead_times
WHERE item_no <> '' AND vendor_no <> ''
GROUP BY ALL
