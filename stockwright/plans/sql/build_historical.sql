-- uses: loaded_records, stored_keys
WITH wanted AS (
    SELECT company, unnest(['Items', 'ILE', 'ValueEntry']) AS feed
    FROM (VALUES ('ALDER'), ('BIRCH'), ('CEDAR')) AS companies (company)
),
added AS (
    SELECT feed, min(company) AS company FROM stored_keys WHERE company <> 'MAIN' GROUP BY feed, row_key
)
SELECT wanted.company, wanted.feed, file_name, count(row_no) AS rows_read,
    count(reason) AS rows_rejected,
    (SELECT count(*) FROM added WHERE (added.company, added.feed) = (wanted.company, wanted.feed))
        AS rows_added
FROM wanted LEFT JOIN loaded_records USING (company, feed)
GROUP BY 1, 2, 3
