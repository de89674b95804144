-- uses: delivery_rows
WITH cooled AS (
    SELECT *, row_number() OVER (PARTITION BY route_id, order_row, cold_chain_breach) AS nth
    FROM delivery_rows
    JOIN dim_product USING (product_id)
    WHERE shipment_row IS NOT NULL AND is_cold_chain = 1
)
SELECT
    route_id,
    count(*) AS n_shipments,
    count(*) FILTER (cold_chain_ok IS NULL) AS n_unchecked,
    count(*) FILTER (cold_chain_breach = 1) AS n_breaches,
    avg(cold_chain_breach) AS breach_rate,
    avg(lead_time) AS mean_lead_time,
    coalesce(sum(order_qty * unit_price) FILTER (cold_chain_breach = 1 AND nth = 1), 0)
        AS breached_value
FROM cooled
GROUP BY route_id
