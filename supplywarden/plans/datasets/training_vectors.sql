-- uses: feature_scales
SELECT
    dataset,
    sample_id,
    label,
    list((x - train_mean) / train_scale ORDER BY feature_no) AS vector,
    least(35, count(*) OVER (PARTITION BY dataset) - 1) AS k
FROM training_values
JOIN feature_scales USING (dataset, feature_no)
GROUP BY dataset, sample_id, label
