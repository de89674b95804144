-- uses: undisturbed_kpis AS scenario_kpis, ranked_scenarios
SELECT
    supplier_id, n_orders, anomaly_rate_model, late_rate, var_lead_time, backorder_rate,
    cold_chain_rate, damage_rate, risk_score, risk_rank
FROM ranked_scenarios
