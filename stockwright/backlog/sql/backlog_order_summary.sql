-- uses: backlog_refresh
SELECT source_system, document_no, first(customer_no ORDER BY line_no) AS customer_no,
    first(salesperson ORDER BY line_no) AS salesperson,
    first(order_date ORDER BY line_no) AS order_date,
    first(budget_group ORDER BY line_no) AS budget_group, count(*) AS line_count,
    sum(outstanding_amount)::DECIMAL(25, 2) AS total_amount,
    sum(if(status = 'In Stock; Ship', outstanding_amount, 0))::DECIMAL(25, 2) AS in_stock_amount,
    sum(if(status = 'On PO', outstanding_amount, 0))::DECIMAL(25, 2) AS on_po_amount,
    sum(if(status = 'Needs PO', outstanding_amount, 0))::DECIMAL(25, 2) AS needs_po_amount,
    (total_amount - in_stock_amount - on_po_amount - needs_po_amount)::DECIMAL(25, 2)
        AS in_work_amount,
    min(shipment_date) AS earliest_ship, max(shipment_date) AS latest_ship,
    count(DISTINCT shipment_date) > 1 AS mixed_ship_dates,
    greatest(DATE '2025-06-18' - earliest_ship, 0)::INT AS days_late,
    coalesce(string_agg(DISTINCT location_code, ',' ORDER BY location_code)
        FILTER (location_code <> ''), '') AS location_codes
FROM backlog_refresh LEFT JOIN app_settings ON kind = 'budget_map' AND code = location_code
GROUP BY 1, 2
