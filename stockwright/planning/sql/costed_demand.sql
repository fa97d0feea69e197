-- uses: demand_summary
SELECT d.item_no, location_code, greatest(total_qty_used, 0) * greatest(unit_cost, 0) AS spend
FROM demand_summary AS d LEFT JOIN item_master AS i ON company = 'MAIN' AND i.item_no = d.item_no
