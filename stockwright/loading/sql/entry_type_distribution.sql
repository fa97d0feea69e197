-- uses: loaded_records
WITH ranked AS (
    SELECT coalesce(t['entrytype'], '') AS entry_type,
        (row_number() OVER (ORDER BY count(*) DESC, entry_type))::INT AS frequency_rank,
        count(*) AS record_count
    FROM loaded_records
    WHERE feed = 'ValueEntry'
    GROUP BY 1
)
SELECT *, frequency_rank IS NOT DISTINCT FROM (
    SELECT min(frequency_rank) FROM ranked WHERE entry_type IN ('Purchase', 'purchase', '0')
) AS is_purchase_code
FROM ranked
WHERE frequency_rank <= 10
