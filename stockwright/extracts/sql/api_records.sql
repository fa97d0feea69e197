-- uses: api_values
-- One row per record, with maps from field name to code (c), number (n) and date (d).
SELECT source_system, pull_date, endpoint, page_id, pos, record,
    map_from_entries(list((field, code))) AS c,
    map_from_entries(list((field, coalesce(number, 0)))) AS n,
    map_from_entries(list((field, day))) AS d
FROM api_values
GROUP BY ALL
