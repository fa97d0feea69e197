-- uses: export_records, snapshot_selection
WITH files AS (
    SELECT folder, file_name,
        row_number() OVER (PARTITION BY company, folder ORDER BY stamp DESC, file_name DESC) AS age
    FROM snapshot_selection
    WHERE feed = 'Items'
    WINDOW same_folder AS (PARTITION BY company, folder)
    QUALIFY bool_or(chosen) OVER same_folder AND count(*) OVER same_folder > 1
),
cards AS (
    SELECT company, age, t['itemno'] AS item_no, t, n
    FROM export_records JOIN files USING (folder, file_name)
    WHERE item_no <> ''
    QUALIFY row_no = max(row_no) OVER (PARTITION BY company, age, item_no)
),
pairs AS (
    SELECT company, item_no, a.t AS old_t, a.n AS old_n, b.t AS new_t, b.n AS new_n,
        CASE WHEN a.age IS NULL THEN 'added' WHEN b.age IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        unnest(if(change_kind = 'changed', ['description', 'baseunitofmeasure', 'vendorno',
            'leadtimecalculation', 'itemcategorycode', 'unitcost'], [''])) AS field
    FROM (FROM cards WHERE age = 2) AS a
    FULL JOIN (FROM cards WHERE age = 1) AS b USING (company, item_no)
)
SELECT company, item_no, field, change_kind,
    CASE WHEN field <> '' THEN coalesce(old_t[field], '') END AS old_value,
    CASE WHEN field <> '' THEN coalesce(new_t[field], '') END AS new_value
FROM pairs
WHERE CASE field
    WHEN '' THEN true
    WHEN 'unitcost' THEN coalesce(old_n[field], 0) <> coalesce(new_n[field], 0)
    ELSE old_value <> new_value
END
