WITH entries AS (
    SELECT 'legacy_monthly_demand' AS table_name, company, item_no, location_code, posting_date,
        entry_type, quantity AS control
    FROM item_ledger
    UNION ALL
    SELECT 'legacy_value_summary', company, item_no, location_code, posting_date, entry_type,
        cost_amount_actual
    FROM value_entries
    WHERE entry_type = 0
)
SELECT table_name, count(company) AS source_rows,
    count(DISTINCT (item_no, coalesce(location_code, ''), last_day(posting_date), entry_type))
        FILTER (company IS NOT NULL) AS target_rows,
    coalesce(source_rows / nullif(target_rows, 0), 0) AS "compression",
    coalesce(sum(control), 0)::DECIMAL(25, 2) AS control_total,
    strftime(min(posting_date), '%Y-%m') AS first_month,
    strftime(max(posting_date), '%Y-%m') AS last_month
FROM (VALUES ('legacy_monthly_demand'), ('legacy_value_summary')) AS wanted (table_name)
LEFT JOIN (FROM entries WHERE company <> 'MAIN') USING (table_name)
GROUP BY 1
