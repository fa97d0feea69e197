-- uses: current_records, supply_keys
WITH lines AS (
    SELECT source_system, record, d,
        coalesce(c['Document_No'], '') AS document_no,
        trunc(coalesce(n['Line_No'], 0))::INT AS line_no,
        coalesce(c['Location_Code'], '') AS location_code,
        coalesce(c['No'], '') AS item_no,
        coalesce(n['Quantity'], 0) AS quantity,
        n['Outstanding_Quantity'] AS outstanding_quantity,
        coalesce(n['Inventory'], 0) AS qty_on_hand,
        -- The open amount in cents is the exact fraction above / below.
        (coalesce(n['Line_Amount'], 0) * 1e8)::HUGEINT * (outstanding_quantity * 1e8)::HUGEINT AS above,
        (if(quantity = 0, outstanding_quantity, quantity) * 1e8)::HUGEINT * 1000000 AS below
    FROM current_records
    WHERE endpoint = 'sales_lines' AND c['Document_Type'] = 'Order' AND outstanding_quantity > 0
    QUALIFY row_number() OVER (
        PARTITION BY source_system, document_no, line_no ORDER BY page_id DESC, pos DESC) = 1
),
headers AS (
    SELECT source_system, coalesce(c['No'], '') AS document_no,
        record ->> 'Created_By' AS salesperson, d['Order_Date'] AS order_date
    FROM current_records
    WHERE endpoint = 'sales_orders'
    QUALIFY row_number() OVER (
        PARTITION BY source_system, document_no ORDER BY page_id DESC, pos DESC) = 1
)
SELECT source_system, document_no, line_no, record ->> 'Sell_to_Customer_No' AS customer_no,
    record ->> 'Sell_to_Customer_Name' AS customer_name, location_code, salesperson, item_no,
    record ->> 'Description' AS description, quantity, outstanding_quantity,
    record ->> 'Unit_of_Measure_Code' AS uom,
    ((sign(above) * sign(below) * ((2 * abs(above) + abs(below)) // (2 * abs(below))))::BIGINT
        * 0.01)::DECIMAL(15, 2) AS outstanding_amount,
    d['Shipment_Date'] AS shipment_date, order_date, qty_on_hand,
    ['In Stock; Ship', 'On Assembly', 'In Production', 'On PO', 'Needs PO'][list_position(
        [qty_on_hand >= outstanding_quantity, on_assembly, in_production, on_po, true], true)
    ] AS status,
    ((record -> 'Drop_Shipment')::VARCHAR = 'true') IS TRUE AS is_drop_ship
FROM lines
LEFT JOIN headers USING (source_system, document_no)
LEFT JOIN supply_keys USING (source_system, item_no, location_code)
