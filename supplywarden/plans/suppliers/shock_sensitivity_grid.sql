-- uses: busiest_supplier_shocks AS shocks, shocked_kpis AS scenario_kpis, ranked_scenarios
SELECT
    scenario[1]::INT AS multiplier_pct, scenario[2]::INT AS boost_pct, supplier_id, is_shocked,
    late_rate, var_lead_time, backorder_rate, risk_score, risk_rank
FROM ranked_scenarios
