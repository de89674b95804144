-- uses: inventory_rollforward
WITH numbered AS (
    SELECT
        *,
        max(stock_date) OVER (PARTITION BY pharmacy_id, product_id) AS series_end,
        stock_date - (row_number() OVER (
            PARTITION BY pharmacy_id, product_id, stockout_flag ORDER BY stock_date
        ))::INT AS island
    FROM inventory_rollforward
)
SELECT
    pharmacy_id,
    product_id,
    min(stock_date) AS first_day,
    max(stock_date) AS last_day,
    count(*)::INT AS n_days,
    sum(daily_sales - starting_inventory - arrivals)::BIGINT AS lost_units,
    max(stock_date) = series_end AS is_ongoing
FROM numbered
WHERE stockout_flag = 1
GROUP BY pharmacy_id, product_id, island, series_end
