-- uses: period_spend
SELECT vendor_no, (row_number() OVER (ORDER BY raw_spend DESC, vendor_no))::INT AS spend_rank,
    receipt_rows, unique_lines, dup_factor, raw_spend, dedup_spend, ledger_spend
FROM period_spend
WHERE period = 'ytd' AND receipt_rows > 0
QUALIFY spend_rank <= 20
