-- uses: checked_pages
WITH counts AS (
    SELECT source_system, pull_date, endpoint, count(*) AS page_count,
        count(*) - count(records) AS unreadable_pages,
        coalesce(sum(len(records)), 0)::BIGINT AS record_count,
        min(page_id) FILTER (records IS NULL) AS first_unreadable_page
    FROM checked_pages
    GROUP BY ALL
)
SELECT *, pull_date IS NOT DISTINCT FROM (
    SELECT max(pull_date) FROM counts AS other
    WHERE other.source_system = counts.source_system AND endpoint = 'sales_lines'
        AND unreadable_pages = 0
) AS is_current
FROM counts
