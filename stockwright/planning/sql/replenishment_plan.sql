-- uses: abc_by_location, demand_summary, pack_size
WITH inputs AS (
    SELECT item_no, location_code, abc_class, greatest(adu, 0) AS adu, vendor_no,
        upper(trim(lead_time_calc, ' ')) AS formula, coalesce(pack_size, 1) AS pack_size,
        (total_qty_used * 100)::HUGEINT AS hundredths
    FROM abc_by_location
    JOIN demand_summary USING (item_no, location_code)
    LEFT JOIN pack_size USING (item_no)
    LEFT JOIN (FROM item_master WHERE company = 'MAIN') USING (item_no)
)
SELECT item_no, location_code, abc_class, adu, vendor_no,
    coalesce(CASE WHEN regexp_full_match(formula, '\d{1,3}[DWM]')
        THEN nullif(formula[:-2]::INT, 0) * [1, 7, 30][strpos('DWM', formula[-1])]
    END, 5) AS lead_time_days,
    [10, 20, 30][strpos('ABC', abc_class)] AS order_freq_days,
    [10, 15, 20][strpos('ABC', abc_class)] AS ss_days,
    pack_size, adu * ss_days AS safety_stock, adu * lead_time_days + safety_stock AS reorder_point,
    pack_size::DOUBLE * (1 + (greatest(hundredths * order_freq_days * 365, 100 * 182 * 252) - 1)
        // ((pack_size * 100)::HUGEINT * 182 * 252)) AS min_order_qty,
    reorder_point + min_order_qty AS max_order_qty,
    if(hundredths * 365 <= 500 * 182 * 252, '1-bin', '2-bin') AS system_type
FROM inputs
