-- uses: loaded_records
SELECT if(feed = 'Vendors', 'vendor', 'customer') AS kind, t[kind || 'no'] AS partner_no,
    coalesce(t['name'], '') AS name,
    coalesce(t['city'], '') AS city,
    coalesce(t['state'], '') AS state,
    coalesce(t['country'], '') AS country,
    coalesce(t['paymenttermscode'], '') AS payment_terms,
    if(kind = 'customer', coalesce(n['creditlimit'], 0), NULL) AS credit_limit,
    if(kind = 'vendor', coalesce(t['currencycode'], ''), NULL) AS currency_code,
    if(kind = 'vendor', coalesce(t['leadtime'], ''), NULL) AS lead_time,
    f['blocked'] IS TRUE AS blocked
FROM loaded_records
WHERE feed IN ('Customers', 'Vendors') AND reason IS NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY kind, partner_no)
