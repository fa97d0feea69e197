WITH files AS (
    SELECT folder, file_name, count(*) AS record_count,
        regexp_extract(file_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)_(\d{8}|\d{4}_\d\d_\d\d)\.csv$',
            ['feed', 'company', 'stamp']) AS part
    FROM export_rows
    GROUP BY folder, file_name
),
named AS (
    SELECT folder, file_name, record_count,
        CASE WHEN folder IN ('api', 'sql') AND part.stamp NOT LIKE '0000%'
            THEN try_strptime(replace(part.stamp, '_', ''), '%Y%m%d')::DATE
        END AS stamp,
        CASE WHEN stamp IS NULL THEN NULL WHEN part.feed = 'ReturnShipments' THEN 'ReturnReceipts'
            ELSE part.feed
        END AS feed,
        CASE WHEN stamp IS NOT NULL THEN part.company END AS company
    FROM files
)
SELECT folder, file_name, feed, company, stamp,
    stamp IS NOT NULL AND row_number() OVER (
        PARTITION BY feed, company ORDER BY folder, stamp DESC, file_name DESC) = 1 AS chosen,
    record_count
FROM named
