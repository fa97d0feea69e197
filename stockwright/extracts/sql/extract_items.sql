SELECT company, item_no, description, description_2, base_uom, unit_cost, standard_cost, unit_price,
    vendor_no, blocked, lead_time_calc, item_category_code, last_date_modified,
    inventory_posting_group, reordering_policy, reorder_point, safety_stock_qty, minimum_order_qty,
    maximum_order_qty, reorder_quantity, maximum_inventory, order_multiple, costing_method,
    purchasing_code, sales_blocked, purchasing_blocked
FROM item_master
WHERE NOT blocked
