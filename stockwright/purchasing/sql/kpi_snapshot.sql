-- uses: purchase_order_lines
WITH measures AS (
    SELECT coalesce(location_code, '') AS location_code, coalesce(label, purchaser_code, '') AS buyer,
        100 * count(*) FILTER (outstanding_quantity > 0 AND is_late)
            / nullif(count(*) FILTER (outstanding_quantity > 0), 0) AS late_line_pct,
        100 * count(*) FILTER (outstanding_quantity > 0 AND unconfirmed)
            / nullif(count(*) FILTER (outstanding_quantity > 0), 0) AS unconfirmed_pct,
        sum(coalesce(rni_value, 0)::DECIMAL(38, 6))::DOUBLE AS rni_value
    FROM purchase_order_lines LEFT JOIN app_settings ON kind = 'buyer' AND code = purchaser_code
    GROUP BY 1, 2
)
SELECT DATE '2025-06-18' AS snapshot_date, location_code, buyer, kpi_key, actual,
    amount::DOUBLE AS target, actual <= target AS on_target
FROM measures UNPIVOT INCLUDE NULLS (actual FOR kpi_key IN (late_line_pct, unconfirmed_pct, rni_value))
LEFT JOIN app_settings ON kind = 'kpi_goal' AND code = kpi_key
