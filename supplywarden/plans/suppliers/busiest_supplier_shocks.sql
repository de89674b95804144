-- uses: delivery_rows
SELECT
    [multiplier_pct, boost_pct] AS scenario,
    (SELECT supplier_id FROM delivery_rows GROUP BY ALL ORDER BY count(*) DESC, supplier_id LIMIT 1)
        AS target,
    multiplier_pct / 100 AS multiplier,
    boost_pct / 100 AS boost
FROM generate_series(100, 300, 50) AS m(multiplier_pct), generate_series(0, 50, 10) AS b(boost_pct)
