-- Raw orders with their readable dates and failed checks.
SELECT
    *,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
        THEN try_cast(order_date AS DATE) END AS ordered_on,
    CASE WHEN regexp_full_match(requested_delivery_date, '\d{4}-\d\d-\d\d')
        AND requested_delivery_date >= '0001'
        THEN try_cast(requested_delivery_date AS DATE) END AS wanted_on,
    concat_ws(
        '|',
        CASE WHEN order_qty IS NULL OR isnan(order_qty) OR order_qty < 1 THEN 'NEG_OR_ZERO_QTY' END,
        CASE WHEN unit_price IS NULL OR isnan(unit_price) OR unit_price <= 0
            THEN 'NON_POSITIVE_PRICE' END,
        CASE WHEN coalesce(wanted_on < ordered_on, true) THEN 'INVALID_REQUESTED_DATE' END,
        CASE WHEN coalesce(order_id, '') = '' THEN 'MISSING_ORDER_ID' END,
        CASE WHEN coalesce(pharmacy_id, '') = '' THEN 'MISSING_PHARMACY_ID' END,
        CASE WHEN coalesce(supplier_id, '') = '' THEN 'MISSING_SUPPLIER_ID' END,
        CASE WHEN coalesce(product_id, '') = '' THEN 'MISSING_PRODUCT_ID' END
    ) AS validation_errors,
    validation_errors = '' AS is_valid
FROM fact_orders_daily
