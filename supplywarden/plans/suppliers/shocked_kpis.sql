-- Every supplier's KPIs under each row of shocks(scenario, target, multiplier, boost), which the
-- using statement supplies.
WITH moved AS (
    SELECT
        *,
        coalesce(supplier_id = target, false) AS is_shocked,
        CASE WHEN is_shocked THEN ship_date + ceil(coalesce(lead_time, 0) * multiplier::DOUBLE)::INT
            ELSE delivery_date END AS arrival
    FROM delivery_rows, shocks
)
SELECT
    scenario,
    supplier_id,
    is_shocked,
    count(*) FILTER (arrival > requested_delivery_date) AS late_orders,
    avg(label) AS anomaly_rate_model,
    late_orders / count(*) AS late_rate,
    coalesce(var_samp(arrival - ship_date), 0) AS var_lead_time,
    avg(backorder_flag) + (1 - avg(backorder_flag)) * max(boost) * is_shocked::INT
        AS backorder_rate,
    avg(cold_chain_breach) AS cold_chain_rate,
    avg(damage_flag) AS damage_rate
FROM moved
GROUP BY scenario, supplier_id, is_shocked
