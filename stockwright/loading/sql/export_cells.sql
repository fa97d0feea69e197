-- Every value under every header, read as text, number, flag and date.
WITH split AS (
    SELECT folder, file_name, row_no,
        regexp_extract_all(replace(header, chr(65279), '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            AS names,
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM export_rows
),
cells AS (
    SELECT folder, file_name, row_no, generate_subscripts(names, 1) AS pos, unnest(names) AS caption,
        coalesce(unnest(fields[:len(names)]), '') AS cell
    FROM split
),
texts AS (
    SELECT folder, file_name, row_no, pos,
        lower(regexp_replace(caption, '[^A-Za-z0-9]', '', 'g')) AS name,
        trim(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), E' \t\n\r\f' || chr(11))
            AS text
    FROM cells
)
SELECT *,
    CASE WHEN regexp_full_match(replace(text, ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN replace(text, ',', '')::DOUBLE
    END AS number,
    lower(text) IN ('true', 'yes', '1') AS flag,
    CASE
        WHEN regexp_matches(text[:10], '^0000-|/0000$') THEN NULL
        WHEN regexp_full_match(text[:10], '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(text[:10], ['%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y'])::DATE
        WHEN text NOT LIKE '%,%' AND number > 30000 AND number < 60000
            THEN DATE '1899-12-30' + floor(number)::INT
    END AS day
FROM texts
