-- uses: loaded_records
SELECT if(feed = 'ILE', t['locationcode'], t['code']) AS location_code,
    if(feed = 'ILE', NULL, coalesce(t['name'], '')) AS location_name, true AS is_active,
    CASE WHEN feed = 'Locations' THEN 'master' WHEN company = 'MAIN' THEN 'live_ledger'
        ELSE 'history_ledger'
    END AS origin
FROM loaded_records
WHERE feed IN ('Locations', 'ILE') AND reason IS NULL AND location_code <> ''
QUALIFY row_number() OVER (PARTITION BY location_code ORDER BY origin DESC, row_no DESC) = 1
