-- uses: delivery_rows
SELECT
    date_trunc('month', order_date)::DATE AS scenario,
    supplier_id,
    count(*) AS n_orders,
    avg(label) AS anomaly_rate_model,
    avg(late_flag) AS late_rate,
    coalesce(var_samp(lead_time), 0) AS var_lead_time,
    avg(backorder_flag) AS backorder_rate,
    avg(cold_chain_breach) AS cold_chain_rate,
    avg(damage_flag) AS damage_rate
FROM delivery_rows
GROUP BY ALL
