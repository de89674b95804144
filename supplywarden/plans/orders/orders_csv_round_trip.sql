-- uses: checked_orders
SELECT
    order_row,
    nullif(order_date, '') AS order_date,
    nullif(order_id, '') AS order_id,
    nullif(pharmacy_id, '') AS pharmacy_id,
    nullif(supplier_id, '') AS supplier_id,
    nullif(product_id, '') AS product_id,
    CASE WHEN NOT isnan(order_qty) THEN order_qty END AS order_qty,
    CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price,
    nullif(requested_delivery_date, '') AS requested_delivery_date,
    nullif(order_channel, '') AS order_channel,
    is_priority,
    validation_errors,
    is_valid
FROM checked_orders
