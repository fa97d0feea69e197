WITH fields AS (
    SELECT DISTINCT edit_id, ref_no, updated_by, updated_at,
        unnest(['ship_this_month', 'material_ordered', 'reviewed_ship_date', 'notes']) AS field,
        unnest([ship_this_month, material_ordered, reviewed_ship_date::VARCHAR, notes]) AS new_value
    FROM planner_edits
    WHERE kind = 'order_review'
)
SELECT edit_id, field, ref_no AS document_no,
    lag(new_value) OVER (PARTITION BY ref_no, field ORDER BY updated_at, edit_id) AS old_value,
    new_value, updated_by AS changed_by, updated_at AS changed_at
FROM fields
QUALIFY old_value IS DISTINCT FROM new_value
