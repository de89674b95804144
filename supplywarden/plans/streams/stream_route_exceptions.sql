-- uses: dated_shipments
SELECT
    route_id,
    date_trunc('week', delivered_on)::DATE AS week_start,
    count(*) AS n_deliveries,
    count(*) FILTER (cold_chain_ok = 0) AS n_breaches,
    count(*) FILTER (damage_flag = 1) AS n_damaged,
    avg(lead_time) AS mean_lead_time
FROM (SELECT DISTINCT * EXCLUDE (shipment_row, received_at) FROM dated_shipments)
WHERE delivered_on IS NOT NULL
GROUP BY route_id, week_start
