-- uses: delivery_rows, inventory_rollforward
WITH tracked AS (
    SELECT
        d.supplier_id,
        d.backorder_flag,
        EXISTS (
            FROM inventory_rollforward later
            WHERE later.pharmacy_id = d.pharmacy_id AND later.product_id = d.product_id
                AND later.stock_date BETWEEN d.delivery_date + 1 AND d.delivery_date + 7
                AND later.stockout_flag = 1
        ) AS followed
    FROM delivery_rows d
    JOIN inventory_rollforward i
        ON i.pharmacy_id = d.pharmacy_id AND i.product_id = d.product_id
        AND i.stock_date = d.delivery_date
)
SELECT
    supplier_id,
    backorder_flag,
    count(*) AS n_deliveries,
    count(*) FILTER (followed) AS n_followed,
    n_followed / n_deliveries AS stockout_rate
FROM tracked
GROUP BY supplier_id, backorder_flag
