-- uses: api_records, api_pull_status
SELECT api_records.*
FROM api_records JOIN api_pull_status USING (source_system, pull_date, endpoint)
WHERE is_current
