-- uses: loaded_records
WITH cards AS (
    SELECT t['itemno'] AS item_no, if(company = 'MAIN', 'live', 'history') AS store,
        first({'t': t, 'n': n, 'f': f, 'd': d} ORDER BY company, row_no) AS a,
        last({'t': t, 'n': n} ORDER BY company, row_no) AS z
    FROM loaded_records
    WHERE feed = 'Items' AND reason IS NULL
    GROUP BY ALL
)
SELECT item_no, store,
    coalesce(z.t['description'], '') AS description,
    coalesce(a.t['description2'], '') AS description_2,
    coalesce(a.t['baseunitofmeasure'], 'EA') AS base_uom,
    coalesce(z.n['unitcost'], 0) AS unit_cost,
    coalesce(a.n['standardcost'], 0) AS standard_cost,
    coalesce(a.n['unitprice'], 0) AS unit_price,
    coalesce(a.t['vendorno'], '') AS vendor_no,
    a.f['blocked'] IS TRUE AS blocked,
    coalesce(z.t['leadtimecalculation'], '') AS lead_time_calc,
    coalesce(z.t['itemcategorycode'], '') AS item_category_code,
    a.d['lastdatemodified'] AS last_date_modified,
    coalesce(z.t['inventorypostinggroup'], '') AS inventory_posting_group,
    coalesce(a.t['reorderingpolicy'], '') AS reordering_policy,
    coalesce(z.n['reorderpoint'], 0) AS reorder_point,
    coalesce(z.n['safetystockquantity'], 0) AS safety_stock_qty,
    coalesce(a.n['minimumorderquantity'], 0) AS minimum_order_qty,
    coalesce(a.n['maximumorderquantity'], 0) AS maximum_order_qty,
    coalesce(a.n['reorderquantity'], 0) AS reorder_quantity,
    coalesce(a.n['maximuminventory'], 0) AS maximum_inventory,
    coalesce(z.n['ordermultiple'], 0) AS order_multiple,
    coalesce(a.t['costingmethod'], '') AS costing_method,
    coalesce(a.t['purchasingcode'], '') AS purchasing_code,
    a.f['salesblocked'] IS TRUE AS sales_blocked,
    a.f['purchasingblocked'] IS TRUE AS purchasing_blocked
FROM cards
QUALIFY store = max(store) OVER (PARTITION BY item_no)
