-- uses: build_live, stored_keys
SELECT feed, rows_stored AS live_rows,
    count(DISTINCT row_key) FILTER (company <> 'MAIN') AS history_rows,
    count(DISTINCT row_key) AS merged_rows, live_rows + history_rows - merged_rows AS history_ignored
FROM build_live LEFT JOIN stored_keys USING (feed)
GROUP BY 1, 2
