-- Delivery rows with their unfilled rolling features and the rules' flag.
-- uses: rolling_demand_features, rolling_lead_time_features
SELECT
    d.*,
    q.* EXCLUDE (order_row, shipment_row),
    l.* EXCLUDE (order_row, shipment_row),
    greatest(qty_spike_flag, late_flag_rule, cold_chain_breach, backorder_flag) AS anomaly_flag_rule
FROM delivery_rows d
JOIN rolling_demand_features q
    ON q.order_row = d.order_row AND q.shipment_row IS NOT DISTINCT FROM d.shipment_row
JOIN rolling_lead_time_features l
    ON l.order_row = d.order_row AND l.shipment_row IS NOT DISTINCT FROM d.shipment_row
