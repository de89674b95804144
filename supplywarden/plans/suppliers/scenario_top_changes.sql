-- uses: first_supplier_shock AS shocks, shocked_kpis AS scenario_kpis, ranked_scenarios
SELECT
    supplier_id,
    (row_number() OVER (ORDER BY round(a.risk_score - b.risk_score, 9) DESC, supplier_id))::INT
        AS list_position,
    b.risk_score AS risk_score_before,
    b.risk_rank AS risk_rank_before,
    a.risk_score AS risk_score_after,
    a.risk_rank AS risk_rank_after,
    round(a.risk_score - b.risk_score, 9) AS risk_score_delta,
    a.risk_rank - b.risk_rank AS risk_rank_delta
FROM ranked_scenarios b
JOIN ranked_scenarios a USING (supplier_id)
WHERE b.scenario = 'base' AND a.scenario = 'shock'
QUALIFY list_position <= 10
