-- uses: inventory_rollforward
SELECT
    pharmacy_id,
    product_id,
    max(i.stock_date) AS stock_date,
    arg_max(ending_inventory, i.stock_date) AS ending_inventory,
    arg_max(i.stockout_flag, i.stock_date) AS stockout_flag,
    sum(i.stockout_flag)::BIGINT AS n_stockout_days,
    sum(n_movements)::BIGINT AS n_movements
FROM inventory_rollforward i
LEFT JOIN daily_movements USING (pharmacy_id, product_id, stock_date)
GROUP BY pharmacy_id, product_id
