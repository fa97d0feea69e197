-- uses: entry_labels
SELECT item_no, coalesce(location_code, '') AS location_code,
    strftime(posting_date, '%Y-%m') AS year_month,
    coalesce(label, entry_type::VARCHAR) AS entry_type,
    sum(coalesce(cost_amount_actual, 0))::DECIMAL(25, 2) AS total_cost_actual,
    sum(coalesce(sales_amount_actual, 0))::DECIMAL(25, 2) AS total_sales_actual,
    sum(coalesce(invoiced_quantity, 0))::DECIMAL(25, 2) AS total_qty, count(*) AS txn_count
FROM value_entries LEFT JOIN entry_labels USING (entry_type)
GROUP BY 1, 2, 3, 4
