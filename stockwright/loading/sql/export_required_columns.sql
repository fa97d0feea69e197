-- uses: export_cells
WITH headers AS (
    SELECT * FROM export_cells
    WHERE starts_with(file_name, 'ILE_') OR starts_with(file_name, 'ValueEntry_')
    QUALIFY row_no = min(row_no) OVER (PARTITION BY folder, file_name)
),
needs AS (
    SELECT *, unnest(['postingdate', 'itemno', 'locationcode', 'entrytype',
        if(starts_with(file_name, 'ILE_'), 'quantity', 'costamountactual')]) AS required_name
    FROM headers
),
matched AS (
    SELECT folder, file_name, required_name,
        first(name ORDER BY name <> required_name, pos) FILTER (contains(name, required_name))
            AS matched_name
    FROM needs
    GROUP BY ALL
)
SELECT *,
    CASE WHEN matched_name = required_name THEN 'exact' WHEN matched_name IS NULL THEN 'missing'
        ELSE 'substring'
    END AS match_kind,
    count(matched_name) OVER (PARTITION BY folder, file_name) = 5 AS file_ok
FROM matched
