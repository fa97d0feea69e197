-- uses: checked_pages
-- Every field of every record, read as code, number and date.
WITH records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS pos
    FROM checked_pages
),
fields AS (
    SELECT *, unnest(json_keys(record)) AS field, unnest(record ->> '$.*') AS raw FROM records
)
SELECT *, coalesce(trim(raw, E' \t\n\r\f' || chr(11)), '') AS code,
    CASE
        WHEN regexp_full_match(code, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN code::DOUBLE
    END AS number,
    CASE
        WHEN regexp_matches(raw, '^\d{4}-\d\d-\d\d') AND raw NOT LIKE '0000%'
        THEN try_cast(raw[:10] AS DATE)
    END AS day
FROM fields
