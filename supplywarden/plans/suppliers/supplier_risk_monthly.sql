-- uses: monthly_kpis AS scenario_kpis, ranked_scenarios
SELECT
    this.scenario AS month_start, this.supplier_id, this.n_orders, this.risk_score, this.risk_rank,
    this.risk_rank - earlier.risk_rank AS risk_rank_delta
FROM ranked_scenarios this
LEFT JOIN ranked_scenarios earlier
    ON earlier.supplier_id = this.supplier_id
    AND earlier.scenario = this.scenario - INTERVAL 1 MONTH
