-- uses: supplier_risk_ranking
WITH spread AS (
    SELECT
        supplier_id,
        kpi,
        max(x) OVER w - min(x) OVER w AS width,
        CASE WHEN width < 1e-9 THEN 0 ELSE (x - min(x) OVER w) / width END AS norm
    FROM supplier_kpis
    UNPIVOT INCLUDE NULLS (x FOR kpi IN (mean_lead_time, anomaly_rate_rule, mean_fill_rate))
    WINDOW w AS (PARTITION BY kpi)
), scored AS (
    SELECT
        supplier_id,
        max(norm) FILTER (kpi = 'mean_lead_time') AS mean_lead_time_norm,
        max(norm) FILTER (kpi = 'anomaly_rate_rule') AS anomaly_rate_rule_norm,
        max(norm) FILTER (kpi = 'mean_fill_rate') AS mean_fill_rate_norm,
        0.6 * mean_lead_time_norm + 0.5 * anomaly_rate_rule_norm - 0.3 * mean_fill_rate_norm
            AS risk_score
    FROM spread
    GROUP BY supplier_id
)
SELECT
    s.*,
    row_number() OVER (ORDER BY round(s.risk_score, 9) DESC NULLS LAST, supplier_id) AS risk_rank,
    d.risk_rank AS default_rank
FROM scored s
JOIN supplier_risk_ranking d USING (supplier_id)
