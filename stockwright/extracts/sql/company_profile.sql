SELECT table_name, company, company <> 'MAIN' AS is_legacy, count(*) AS row_count,
    min(posting_date) AS first_posting_date, max(posting_date) AS last_posting_date,
    max(entry_no) AS last_entry_no
FROM (
    SELECT 'item_ledger' AS table_name, company, posting_date, entry_no FROM item_ledger
    UNION ALL SELECT 'value_entries', company, posting_date, entry_no FROM value_entries
    UNION ALL SELECT 'vendor_ledger', company, posting_date, entry_no FROM vendor_ledger
)
GROUP BY ALL
