-- uses: period_spend
SELECT vendor_no, raw_spend, dedup_spend, ledger_spend, po_spend,
    greatest(raw_spend, dedup_spend, ledger_spend, po_spend) AS highest_spend,
    least(raw_spend, dedup_spend, ledger_spend, po_spend) AS lowest_spend
FROM period_spend
WHERE period = 'rolling_12m'
