-- uses: valid_orders
SELECT DISTINCT supplier_id FROM valid_orders
