-- One row per training sample and feature.
-- uses: labelled_samples
SELECT
    dataset, sample_id, label,
    generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS x
FROM labelled_samples
JOIN outlier_samples USING (sample_id, dataset)
WHERE status = 'OK'
