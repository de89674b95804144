-- uses: flagged_deliveries
SELECT
    supplier_id,
    count(*) AS n_orders,
    avg(label) AS anomaly_rate_model,
    avg(anomaly_flag_rule) AS anomaly_rate_rule,
    avg(late_flag) AS late_rate,
    avg(lead_time) AS mean_lead_time,
    coalesce(var_samp(lead_time), 0) AS var_lead_time,
    avg(backorder_flag) AS backorder_rate,
    avg(cold_chain_breach) AS cold_chain_rate,
    avg(damage_flag) AS damage_rate,
    avg(fill_rate) AS mean_fill_rate
FROM flagged_deliveries
GROUP BY supplier_id
