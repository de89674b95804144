-- uses: valid_orders, dated_shipments
SELECT
    order_row, shipment_row, o.order_id, pharmacy_id, supplier_id, product_id,
    order_date, requested_delivery_date, order_qty, unit_price,
    shipped_on AS ship_date, delivered_on AS delivery_date, delivered_qty, route_id, lead_time,
    coalesce(delivered_on <= requested_delivery_date, false)::INT AS on_time,
    coalesce(delivered_on > requested_delivery_date, false)::INT AS late_flag,
    least(greatest(coalesce(delivered_qty / order_qty, 0), 0), 1) AS fill_rate,
    coalesce(delivered_qty < order_qty, false)::INT AS backorder_flag,
    coalesce(cold_chain_ok = 0, false)::INT AS cold_chain_breach,
    coalesce(damage_flag, 0) AS damage_flag,
    label, order_channel, cold_chain_ok
FROM valid_orders o
LEFT JOIN dated_shipments s ON s.order_id = o.order_id
