-- uses: valid_orders
WITH daily AS (
    SELECT pharmacy_id, product_id, order_date, sum(order_qty) AS day_qty
    FROM valid_orders
    GROUP BY ALL
), calendar AS (
    SELECT
        pharmacy_id,
        product_id,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
            AS order_date
    FROM daily
    GROUP BY pharmacy_id, product_id
)
SELECT
    pharmacy_id, product_id, order_date, day_qty,
    CASE WHEN count(*) OVER w7 >= 3 THEN avg(coalesce(day_qty, 0)) OVER w7 END AS day_mean_7d,
    CASE WHEN count(*) OVER w30 >= 7 THEN avg(coalesce(day_qty, 0)) OVER w30 END AS day_mean_30d,
    CASE WHEN count(*) OVER w30 >= 7 THEN stddev_samp(coalesce(day_qty, 0)) OVER w30 END
        AS day_std_30d,
    (day_qty - day_mean_30d) / (day_std_30d + 1e-6) AS day_z_30d
FROM calendar
LEFT JOIN daily USING (pharmacy_id, product_id, order_date)
WINDOW
    series AS (PARTITION BY pharmacy_id, product_id ORDER BY order_date),
    w7 AS (series ROWS 6 PRECEDING),
    w30 AS (series ROWS 29 PRECEDING)
QUALIFY day_qty IS NOT NULL
