-- uses: training_values
SELECT
    dataset,
    'x' || feature_no AS feature_name,
    count(*) AS n_rows,
    count(*) FILTER (label = 1) AS n_anomalies,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value
FROM training_values
GROUP BY dataset, feature_no
