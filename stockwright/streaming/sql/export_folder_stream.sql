-- uses: screened_records
SELECT folder, file_name, feed AS import_type, company, stamp AS batch_date, count(*) AS row_count,
    count(*) FILTER (reason IS NULL) AS rows_inserted, count(reason) AS rows_rejected
FROM screened_records
GROUP BY ALL
