-- uses: dated_shipments
SELECT
    shipment_row,
    shipment_id,
    order_id,
    concat_ws(
        '|',
        CASE WHEN ship_date <> '' AND shipped_on IS NULL THEN 'BAD_SHIP_DATE' END,
        CASE WHEN delivery_date <> '' AND delivered_on IS NULL THEN 'BAD_DELIVERY_DATE' END,
        CASE WHEN lead_time < 0 THEN 'NEGATIVE_LEAD_TIME' END,
        CASE WHEN order_id = ''
            OR NOT EXISTS (FROM fact_orders_daily o WHERE o.order_id = s.order_id)
            THEN 'NO_ORDER' END,
        CASE WHEN shipment_id <> '' AND count(*) OVER (PARTITION BY shipment_id) > 1
            THEN 'REPEATED_ID' END
    ) AS problems
FROM dated_shipments s
QUALIFY problems <> ''
