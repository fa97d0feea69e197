-- uses: loaded_records
SELECT folder, file_name, row_no, company, feed, reason, record
FROM loaded_records JOIN export_rows USING (folder, file_name, row_no)
WHERE reason IS NOT NULL
