-- uses: undisturbed_kpis AS scenario_kpis, ranked_scenarios
SELECT supplier_id, COLUMNS('_norm$'), risk_score, risk_rank FROM ranked_scenarios
