-- uses: delivery_rows
SELECT
    order_row,
    shipment_row,
    (count(lead_time) OVER w)::INT AS n_values,
    CASE WHEN n_values >= 10 THEN avg(lead_time) OVER w END AS lt_mean,
    CASE WHEN n_values >= 10 THEN stddev_samp(lead_time) OVER w END AS lt_std,
    (lead_time - lt_mean) / (lt_std + 1e-6) AS lt_z,
    CASE WHEN n_values >= 15 THEN quantile_cont(lead_time::DOUBLE, 0.995) OVER w END AS lt_q995,
    coalesce(n_values >= 15 AND lead_time = max(lead_time) OVER w, false)::INT AS late_flag_rule
FROM delivery_rows
WINDOW w AS (
    PARTITION BY supplier_id ORDER BY order_date, order_row, shipment_row ROWS 29 PRECEDING
)
