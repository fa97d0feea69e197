-- uses: export_cells, snapshot_selection
-- One row per record, with maps from column name to text (t), number (n), flag (f) and date (d).
WITH fields AS (
    SELECT *,
        CASE
            WHEN feed = 'Items' AND name = 'no' THEN 'itemno'
            WHEN feed = 'PO' AND name = 'directunitcost' THEN 'unitcost'
            WHEN feed = 'ValueEntry' AND name = 'itemledgerentrytype' THEN 'entrytype'
            WHEN name = 'itemledgerentryno' THEN 'ileentryno'
            WHEN name = 'globaldimension1code' THEN 'branchcode'
            WHEN name = 'returnshipmentno' THEN 'returnreceiptno'
            ELSE name
        END AS field
    FROM export_cells JOIN snapshot_selection USING (folder, file_name)
    WHERE feed IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY folder, file_name, row_no, field)
)
SELECT folder, file_name, row_no, feed, company, stamp, chosen,
    map_from_entries(list((field, text))) AS t, map_from_entries(list((field, number))) AS n,
    map_from_entries(list((field, flag))) AS f, map_from_entries(list((field, day))) AS d
FROM fields
GROUP BY ALL
