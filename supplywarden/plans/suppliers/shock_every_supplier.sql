-- uses: each_supplier_shock AS shocks, shocked_kpis AS scenario_kpis, ranked_scenarios
SELECT
    a.scenario AS supplier_id,
    max(b.risk_score) FILTER (a.is_shocked) AS risk_score_before,
    max(b.risk_rank) FILTER (a.is_shocked) AS risk_rank_before,
    max(a.risk_score) FILTER (a.is_shocked) AS risk_score_after,
    max(a.risk_rank) FILTER (a.is_shocked) AS risk_rank_after,
    sum(a.late_orders - b.late_orders)::BIGINT AS extra_late_orders,
    count(*) FILTER (a.risk_rank <> b.risk_rank) AS n_ranks_changed
FROM ranked_scenarios b
JOIN ranked_scenarios a USING (supplier_id)
WHERE b.scenario = '' AND a.scenario <> ''
GROUP BY a.scenario
