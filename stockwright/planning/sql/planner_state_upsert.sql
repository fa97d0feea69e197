SELECT kind, ref_no, place AS location_code, edit_id, updated_at, updated_by, ship_this_month,
    material_ordered, reviewed_ship_date, notes, excluded, box_qty, supplement.*
FROM (SELECT *, if(kind = 'item_exclusion', coalesce(location_code, ''), '') AS place FROM planner_edits)
QUALIFY row_number() OVER (PARTITION BY kind, ref_no, place ORDER BY updated_at DESC, edit_id DESC) = 1
