-- Walks the calendar day by day, from a made-up eve on which each series has its opening stock.
-- uses: daily_movements
WITH RECURSIVE openings AS (
    SELECT pharmacy_id, product_id, max(opening_inventory) AS counted
    FROM stock_opening
    GROUP BY ALL
), walk AS (
    SELECT
        pharmacy_id, product_id, min(stock_date) - 1 AS stock_date,
        NULL::BIGINT AS starting_inventory, 0::BIGINT AS arrivals, 0::BIGINT AS daily_sales,
        greatest(coalesce(max(counted), 0), 0) AS ending_inventory, max(stock_date) AS last_day
    FROM daily_movements
    LEFT JOIN openings USING (pharmacy_id, product_id)
    GROUP BY pharmacy_id, product_id
    UNION ALL
    SELECT
        w.pharmacy_id, w.product_id, w.stock_date + 1,
        w.ending_inventory, coalesce(m.arrivals, 0), coalesce(m.daily_sales, 0),
        greatest(w.ending_inventory + coalesce(m.arrivals - m.daily_sales, 0), 0), w.last_day
    FROM walk w
    LEFT JOIN daily_movements m
        ON m.pharmacy_id = w.pharmacy_id AND m.product_id = w.product_id
        AND m.stock_date = w.stock_date + 1
    WHERE w.stock_date < w.last_day
)
SELECT * EXCLUDE (last_day), (ending_inventory = 0)::INT AS stockout_flag
FROM walk
WHERE starting_inventory IS NOT NULL
