-- uses: scored_usage
SELECT item_no, location_code, sum(kept) / (182 * 252 / 365) AS adu,
    coalesce(stddev_samp(kept), 0) AS std_dev,
    coalesce(sum(kept) FILTER (entry_type = 1), 0) / (182 * 252 / 365) AS adu_sales,
    coalesce(sum(kept) FILTER (entry_type <> 1), 0) / (182 * 252 / 365) AS adu_mfg,
    count(kept) AS tx_count, count(kept) FILTER (entry_type = 1) AS tx_count_sales,
    count(kept) FILTER (entry_type <> 1) AS tx_count_mfg,
    count(*) FILTER (is_outlier) AS outliers_excluded, sum(kept)::DECIMAL(25, 2) AS total_qty_used,
    max(posting_date) AS date_last
FROM (SELECT *, if(is_outlier, NULL, used) AS kept FROM scored_usage)
GROUP BY 1, 2
