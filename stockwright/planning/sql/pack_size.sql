-- uses: planner_state_upsert
SELECT item_no, list_filter([order_multiple, box_qty, 1], lambda size: size > 0)[1] AS pack_size,
    CASE WHEN order_multiple > 0 THEN 'erp' WHEN box_qty > 0 THEN 'override' ELSE 'default' END
        AS origin
FROM item_master LEFT JOIN planner_state_upsert ON kind = 'box_qty' AND ref_no = item_no
WHERE company = 'MAIN'
