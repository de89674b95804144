SELECT
    pharmacy_id,
    product_id,
    movement_date AS stock_date,
    coalesce(sum(arrivals), 0)::BIGINT AS arrivals,
    coalesce(sum(daily_sales), 0)::BIGINT AS daily_sales,
    count(*) AS n_movements
FROM (SELECT DISTINCT ON (movement_id) * FROM stock_movements)
WHERE movement_date IS NOT NULL AND pharmacy_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
