-- uses: delivery_rows
SELECT
    supplier_id,
    pharmacy_id,
    count(*) AS n_orders_hit,
    coalesce(sum(ceil(lead_time * 1.5) - lead_time), 0)::BIGINT AS extra_lead_days,
    count(*) FILTER (
        on_time = 1 AND ship_date + ceil(lead_time * 1.5)::INT > requested_delivery_date
    ) AS extra_late_orders,
    count(*) FILTER (backorder_flag = 0) * 0.1::DOUBLE AS expected_extra_backorders
FROM delivery_rows
WHERE supplier_id = (
    SELECT supplier_id FROM valid_orders GROUP BY ALL ORDER BY count(*) DESC, supplier_id LIMIT 1
)
GROUP BY supplier_id, pharmacy_id
