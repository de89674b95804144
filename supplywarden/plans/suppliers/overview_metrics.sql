-- uses: flagged_deliveries
SELECT
    count(*) AS n_orders,
    count(DISTINCT supplier_id) AS n_suppliers,
    coalesce(string_agg(DISTINCT supplier_id, '|' ORDER BY supplier_id), '') AS supplier_ids,
    avg(label) AS anomaly_rate_model,
    avg(anomaly_flag_rule) AS anomaly_rate_rule
FROM flagged_deliveries
