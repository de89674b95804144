-- uses: rule_based_kpis AS scenario_kpis, ranked_scenarios
SELECT supplier_id, supplier_name, country, n_orders, risk_score, risk_rank
FROM ranked_scenarios
LEFT JOIN dim_supplier USING (supplier_id)
WHERE risk_rank <= 10
