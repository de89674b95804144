-- uses: valid_orders
SELECT
    order_row,
    CASE WHEN count(*) OVER w7 >= 3 THEN avg(order_qty) OVER w7 END AS qty_mean_7d,
    CASE WHEN count(*) OVER w30 >= 7 THEN avg(order_qty) OVER w30 END AS qty_mean_30d,
    CASE WHEN count(*) OVER w30 >= 7 THEN stddev_samp(order_qty) OVER w30 END AS qty_std_30d,
    CASE WHEN qty_std_30d = 0 THEN 0 ELSE (order_qty - qty_mean_30d) / (qty_std_30d + 1e-6) END
        AS qty_z_30d,
    CASE WHEN count(*) OVER w30 >= 10 THEN quantile_cont(order_qty, 0.995) OVER w30 END
        AS qty_q995_30d,
    (count(*) OVER w30 >= 10 AND order_qty = max(order_qty) OVER w30)::INT AS qty_spike_flag,
    max(received_at) OVER w30 >= TIMESTAMP '2024-03-01' AS is_refreshed
FROM valid_orders
WINDOW
    series AS (PARTITION BY pharmacy_id, product_id ORDER BY order_date, order_row),
    w7 AS (series ROWS 6 PRECEDING),
    w30 AS (series ROWS 29 PRECEDING)
