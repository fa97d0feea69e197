-- uses: erp_planning_export, purchase_order_lines, backlog_refresh
WITH held AS (
    SELECT item_no, location_code, sum(quantity) AS held
    FROM item_ledger WHERE posting_date <= DATE '2025-06-18' GROUP BY ALL
),
bought AS (
    SELECT item_no, location_code, sum(outstanding_quantity) AS bought
    FROM purchase_order_lines WHERE outstanding_quantity > 0 AND drop_shipment IS NOT TRUE GROUP BY ALL
),
sold AS (
    SELECT item_no, location_code, sum(outstanding_quantity::DECIMAL(28, 8)) AS sold
    FROM backlog_refresh WHERE NOT is_drop_ship GROUP BY ALL
),
cards AS (FROM item_master WHERE company = 'MAIN' AND purchasing_blocked IS NOT TRUE),
offers AS (
    SELECT item_no, offer.vendor_no, min(offer.last_direct_cost) AS offered
    FROM (SELECT item_no, unnest(vendor_catalog) AS offer FROM cards)
    WHERE offer.last_direct_cost > 0 AND offer.vendor_no <> ''
    GROUP BY ALL
),
positions AS (
    SELECT *, coalesce(held, 0) + coalesce(bought, 0) - coalesce(sold, 0) AS net
    FROM erp_planning_export
    JOIN (SELECT item_no, unit_cost AS card_cost FROM cards) USING (item_no)
    LEFT JOIN held USING (item_no, location_code)
    LEFT JOIN bought USING (item_no, location_code)
    LEFT JOIN sold USING (item_no, location_code)
    LEFT JOIN offers USING (item_no, vendor_no)
)
SELECT item_no, location_code, vendor_no, coalesce(held, 0)::DECIMAL(25, 2) AS qty_on_hand,
    coalesce(bought, 0)::DECIMAL(25, 2) AS qty_on_purch_order,
    coalesce(sold, 0)::DOUBLE AS qty_on_sales_order, net::DOUBLE AS net_position, reorder_point,
    reorder_quantity,
    (reorder_point - net - (reorder_point - net) % reorder_quantity + reorder_quantity)::DECIMAL(25, 2)
        AS order_qty,
    coalesce(offered, card_cost) AS unit_cost, order_qty::DOUBLE * unit_cost AS order_value,
    DATE '2025-06-18' + lead_time_calc[:-2]::INT AS expected_receipt_date
FROM positions
WHERE net <= reorder_point
