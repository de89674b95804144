-- uses: undisturbed_kpis AS scenario_kpis, ranked_scenarios
SELECT supplier_id, risk_rank, kpi, kpi_value, points, points / nullif(risk_score, 0) AS score_share
FROM ranked_scenarios, LATERAL (
    VALUES
        ('anomaly_rate_model', anomaly_rate_model, 0.30 * anomaly_rate_model_norm),
        ('late_rate', late_rate, 0.25 * late_rate_norm),
        ('var_lead_time', var_lead_time, 0.15 * var_lead_time_norm),
        ('backorder_rate', backorder_rate, 0.15 * backorder_rate_norm),
        ('cold_chain_rate', cold_chain_rate, 0.10 * cold_chain_rate_norm),
        ('damage_rate', damage_rate, 0.05 * damage_rate_norm)
) AS parts(kpi, kpi_value, points)
