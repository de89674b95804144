-- uses: valid_orders, shipment_upsert
WITH latest AS (
    FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, order_row DESC) = 1
)
SELECT
    order_id,
    supplier_id,
    order_qty,
    count(shipment_id) AS n_shipments,
    sum(s.delivered_qty)::BIGINT AS delivered_qty,
    max(delivery_date) AS last_delivery_date,
    least(greatest(coalesce(sum(s.delivered_qty) / order_qty, 0), 0), 1) AS fill_rate,
    coalesce(sum(s.delivered_qty) < order_qty, false)::INT AS backorder_flag,
    coalesce(max(delivery_date) > requested_delivery_date, false)::INT AS late_flag
FROM latest
LEFT JOIN shipment_upsert s USING (order_id)
GROUP BY order_id, supplier_id, order_qty, requested_delivery_date
