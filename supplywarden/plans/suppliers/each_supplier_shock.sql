-- One scenario named after each supplier, and the undisturbed one with an empty name.
-- uses: delivery_rows
SELECT DISTINCT supplier_id AS scenario, supplier_id AS target, 1.5 AS multiplier, 0.1 AS boost
FROM delivery_rows
UNION ALL
SELECT '', NULL, NULL, 0
