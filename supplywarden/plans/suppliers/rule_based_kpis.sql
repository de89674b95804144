-- uses: supplier_kpis
SELECT 'rules' AS scenario, * REPLACE (anomaly_rate_rule AS anomaly_rate_model) FROM supplier_kpis
