-- uses: delivery_rows
SELECT
    order_row,
    shipment_row,
    CASE WHEN count(lead_time) OVER w >= 10 THEN avg(lead_time) OVER w END AS lt_mean_30d_supplier,
    CASE WHEN count(lead_time) OVER w >= 10 THEN stddev_samp(lead_time) OVER w END
        AS lt_std_30d_supplier,
    (lead_time - lt_mean_30d_supplier) / (lt_std_30d_supplier + 1e-6) AS lt_z_30d_supplier,
    CASE WHEN count(lead_time) OVER w >= 15 THEN quantile_cont(lead_time::DOUBLE, 0.995) OVER w END
        AS lt_q995_30d_supplier,
    coalesce(count(lead_time) OVER w >= 15 AND lead_time = max(lead_time) OVER w, false)::INT
        AS late_flag_rule
FROM delivery_rows
WINDOW w AS (
    PARTITION BY supplier_id
    ORDER BY pharmacy_id, product_id, order_date, order_row, shipment_row
    ROWS 29 PRECEDING
)
