-- uses: observed_lead_times
-- The deliveries that the lateness model scores, with their outcome.
SELECT company, receipt_no, item_no, max(receipt_date) AS receipt_date, bool_or(NOT on_time) AS is_late
FROM observed_lead_times
WHERE item_no <> '' AND promised_date IS NOT NULL
GROUP BY 1, 2, 3
HAVING max(receipt_date) >= DATE '2025-01-01'
