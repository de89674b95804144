-- uses: flagged_deliveries
WITH described AS (
    SELECT
        anomaly_flag_rule, late_flag, fill_rate,
        country, city, tier, is_cold_chain::VARCHAR AS is_cold_chain, order_channel
    FROM flagged_deliveries
    LEFT JOIN dim_supplier USING (supplier_id)
    LEFT JOIN dim_pharmacy USING (pharmacy_id)
    LEFT JOIN dim_product USING (product_id)
)
SELECT
    segment_kind,
    segment_value,
    count(*) AS n_orders,
    avg(anomaly_flag_rule) AS anomaly_rate_rule,
    avg(late_flag) AS late_rate,
    avg(fill_rate) AS mean_fill_rate
FROM described
UNPIVOT INCLUDE NULLS (
    segment_value FOR segment_kind IN (country, city, tier, is_cold_chain, order_channel)
)
GROUP BY ALL
