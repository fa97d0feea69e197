-- uses: deliveries, item_vendor_catalog
WITH quotes AS (
    SELECT company, item_no, vendor_no,
        min(nullif(formula[:-2]::INT, 0) * [1, 7, 30][strpos('DWM', formula[-1])]) AS catalog_days
    FROM (SELECT *, upper(trim(lead_time_calc, ' ')) AS formula FROM item_vendor_catalog)
    WHERE regexp_full_match(formula, '\d{1,3}[DWM]')
    GROUP BY ALL
)
SELECT company, item_no, vendor_no, count(*) AS receipts, avg(taken) AS mean_days,
    median(taken) AS median_days, avg(promised) AS mean_promised_days, catalog_days,
    median_days - catalog_days AS gap_days
FROM deliveries LEFT JOIN quotes USING (company, item_no, vendor_no)
GROUP BY company, item_no, vendor_no, catalog_days
