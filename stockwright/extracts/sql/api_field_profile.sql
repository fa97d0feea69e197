-- uses: api_values
SELECT endpoint, field AS field_name, count(*) AS present_count,
    count(*) FILTER (code = '') AS empty_count, count(number) AS number_count,
    count(day) AS date_count, min(code) FILTER (code <> '') AS sample_value
FROM api_values
GROUP BY ALL
