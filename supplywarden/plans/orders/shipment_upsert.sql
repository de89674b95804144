-- uses: dated_shipments
SELECT
    shipment_id, shipment_row, order_id, shipped_on AS ship_date, delivered_on AS delivery_date,
    delivered_qty, route_id, cold_chain_ok, damage_flag,
    count(*) OVER (PARTITION BY shipment_id) AS n_versions
FROM dated_shipments
WHERE shipment_id <> ''
QUALIFY
    row_number() OVER (PARTITION BY shipment_id ORDER BY received_at DESC, shipment_row DESC) = 1
