-- uses: backlog_refresh, backlog_csv_import, api_pull_status, snapshot_selection
WITH pulls AS (SELECT DISTINCT source_system, pull_date FROM api_pull_status WHERE is_current)
SELECT source_system, document_no, line_no, customer_no, customer_name, location_code, branch_name,
    salesperson, buyer_name, vendor_no, vendor_name, item_no, description, quantity,
    outstanding_quantity, uom, outstanding_amount, shipment_date, order_date, qty_on_hand, status,
    is_drop_ship, pull_date
FROM (
    SELECT * FROM backlog_refresh JOIN pulls USING (source_system)
    UNION ALL BY NAME
    SELECT lines.*, stamp AS pull_date
    FROM backlog_csv_import AS lines
    JOIN snapshot_selection ON feed = 'OpenOrders' AND chosen AND company = source_system
    ANTI JOIN pulls USING (source_system)
)
