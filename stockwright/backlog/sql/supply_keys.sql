-- uses: current_records
SELECT source_system,
    CASE endpoint
        WHEN 'purchase_lines' THEN c['No']
        WHEN 'assembly_orders' THEN if(c['Item_No'] <> '', c['Item_No'], c['Assembly_Item_No'])
        WHEN 'production_orders' THEN if(c['Source_No'] <> '', c['Source_No'], c['Item_No'])
    END AS item_no,
    coalesce(c['Location_Code'], '') AS location_code,
    bool_or(endpoint = 'purchase_lines') AS on_po,
    bool_or(endpoint = 'assembly_orders') AS on_assembly,
    bool_or(endpoint = 'production_orders') AS in_production
FROM current_records
WHERE item_no <> '' AND if(
    endpoint = 'purchase_lines',
    c['Document_Type'] = 'Order' AND n['Outstanding_Quantity'] > 0,
    coalesce(n['Remaining_Quantity'], n['Remaining_Qty'], n['Quantity'], 1) > 0)
GROUP BY ALL
