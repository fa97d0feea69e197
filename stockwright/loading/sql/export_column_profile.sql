-- uses: export_cells
SELECT folder, file_name, name AS column_name, count(*) AS record_count,
    count(*) FILTER (text = '') AS empty_count, count(number) AS number_count,
    count(*) FILTER (flag) AS true_count, count(day) AS date_count
FROM (
    SELECT * FROM export_cells
    QUALIFY pos = max(pos) OVER (PARTITION BY folder, file_name, row_no, name)
)
GROUP BY ALL
