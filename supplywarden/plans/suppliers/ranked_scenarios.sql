-- The default ranking within each scenario of scenario_kpis, which the using statement supplies.
WITH bounded AS (
    SELECT
        *,
        max(anomaly_rate_model) OVER w - min(anomaly_rate_model) OVER w AS anomaly_rate_model_span,
        anomaly_rate_model - min(anomaly_rate_model) OVER w AS anomaly_rate_model_rise,
        max(late_rate) OVER w - min(late_rate) OVER w AS late_rate_span,
        late_rate - min(late_rate) OVER w AS late_rate_rise,
        max(var_lead_time) OVER w - min(var_lead_time) OVER w AS var_lead_time_span,
        var_lead_time - min(var_lead_time) OVER w AS var_lead_time_rise,
        max(backorder_rate) OVER w - min(backorder_rate) OVER w AS backorder_rate_span,
        backorder_rate - min(backorder_rate) OVER w AS backorder_rate_rise,
        max(cold_chain_rate) OVER w - min(cold_chain_rate) OVER w AS cold_chain_rate_span,
        cold_chain_rate - min(cold_chain_rate) OVER w AS cold_chain_rate_rise,
        max(damage_rate) OVER w - min(damage_rate) OVER w AS damage_rate_span,
        damage_rate - min(damage_rate) OVER w AS damage_rate_rise
    FROM scenario_kpis
    WINDOW w AS (PARTITION BY scenario)
)
SELECT
    *,
    if(anomaly_rate_model_span < 1e-9, 0, anomaly_rate_model_rise / anomaly_rate_model_span)
        AS anomaly_rate_model_norm,
    if(late_rate_span < 1e-9, 0, late_rate_rise / late_rate_span) AS late_rate_norm,
    if(var_lead_time_span < 1e-9, 0, var_lead_time_rise / var_lead_time_span)
        AS var_lead_time_norm,
    if(backorder_rate_span < 1e-9, 0, backorder_rate_rise / backorder_rate_span)
        AS backorder_rate_norm,
    if(cold_chain_rate_span < 1e-9, 0, cold_chain_rate_rise / cold_chain_rate_span)
        AS cold_chain_rate_norm,
    if(damage_rate_span < 1e-9, 0, damage_rate_rise / damage_rate_span)
        AS damage_rate_norm,
    0.30 * anomaly_rate_model_norm + 0.25 * late_rate_norm + 0.15 * var_lead_time_norm
        + 0.15 * backorder_rate_norm + 0.10 * cold_chain_rate_norm + 0.05 * damage_rate_norm
        AS risk_score,
    row_number() OVER (PARTITION BY scenario ORDER BY round(risk_score, 9) DESC, supplier_id)
        AS risk_rank
FROM bounded
