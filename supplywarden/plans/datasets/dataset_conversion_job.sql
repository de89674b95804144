-- uses: labelled_samples
SELECT
    dataset,
    count(label) > 0 AS converted,
    count(label) AS n_rows,
    count(*) - count(label) AS n_rejected,
    (max(len(features)) FILTER (status = 'OK'))::INT AS n_features,
    avg(label) AS anomaly_rate
FROM labelled_samples
JOIN outlier_samples USING (sample_id, dataset)
GROUP BY dataset
