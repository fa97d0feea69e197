-- uses: backlog_order_summary, planner_state_upsert
SELECT source_system, document_no, total_amount,
    CASE lower(trim(ship_this_month, ' ')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No'
        ELSE 'Unreviewed'
    END AS answer,
    material_ordered, reviewed_ship_date, notes, updated_by AS reviewed_by, updated_at AS reviewed_at
FROM backlog_order_summary
LEFT JOIN planner_state_upsert ON kind = 'order_review' AND ref_no = document_no
