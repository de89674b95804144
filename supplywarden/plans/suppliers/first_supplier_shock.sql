-- uses: delivery_rows
SELECT 'shock' AS scenario, min(supplier_id) AS target, 1.5 AS multiplier, 0.1 AS boost
FROM delivery_rows
UNION ALL
SELECT 'base', NULL, NULL, 0
