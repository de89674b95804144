-- uses: valid_orders
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM valid_orders
), placed AS (
    SELECT pharmacy_id, order_date AS calendar_date, count(*) AS n FROM valid_orders GROUP BY ALL
)
SELECT
    pharmacy_id,
    calendar_date,
    (1 + 0.20 * sin(2 * pi() * dayofyear(calendar_date) / 365))
        * (1 + 0.08 * sin(2 * pi() * (dayofyear(calendar_date) % 7) / 7)) AS season_factor,
    CASE WHEN isnan(demand_multiplier) THEN 0.2
        ELSE greatest(0.2, 1.2 * demand_multiplier * season_factor) END AS expected_orders,
    coalesce(n, 0) AS actual_orders
FROM (FROM dim_pharmacy, calendar)
LEFT JOIN placed USING (pharmacy_id, calendar_date)
