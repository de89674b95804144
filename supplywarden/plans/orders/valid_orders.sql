-- uses: checked_orders
SELECT
    * REPLACE (ordered_on AS order_date, wanted_on AS requested_delivery_date),
    coalesce(anomaly_flag_gen = 1, false)::INT AS label
FROM checked_orders
WHERE is_valid
