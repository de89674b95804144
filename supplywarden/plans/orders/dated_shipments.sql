-- Raw shipments with their readable dates and lead time.
SELECT
    *,
    CASE WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d') AND ship_date >= '0001'
        THEN try_cast(ship_date AS DATE) END AS shipped_on,
    CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001'
        THEN try_cast(delivery_date AS DATE) END AS delivered_on,
    (delivered_on - shipped_on)::INT AS lead_time
FROM fact_shipments
