-- Each page once, with its records as a list that is null if the page is unreadable.
WITH valid AS (
    SELECT DISTINCT page_id, source_system, pull_date, endpoint,
        CASE WHEN http_status = 200 AND json_valid(body) THEN body ELSE '{}' END AS body
    FROM api_pages
)
SELECT * EXCLUDE (body),
    CASE
        WHEN json_type(body, '$.value') = 'ARRAY' AND len(
            list_filter(json_extract(body, '$.value[*]'), lambda r: json_type(r) <> 'OBJECT')) = 0
        THEN json_extract(body, '$.value[*]')
    END AS records
FROM valid
