-- uses: incremental_demand_features
SELECT
    pharmacy_id, product_id, count(*) OVER series AS n_orders,
    order_row AS last_order_row, order_qty AS last_qty,
    qty_mean_30d, qty_std_30d, qty_z_30d, qty_spike_flag
FROM valid_orders
JOIN incremental_demand_features USING (order_row)
WINDOW series AS (PARTITION BY pharmacy_id, product_id)
QUALIFY row_number() OVER (series ORDER BY order_date DESC, order_row DESC) = 1
