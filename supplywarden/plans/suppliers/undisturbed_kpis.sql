-- uses: supplier_kpis
SELECT 'base' AS scenario, * FROM supplier_kpis
