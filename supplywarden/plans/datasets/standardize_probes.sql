-- uses: feature_scales
WITH readings AS (
    SELECT
        probe_id, dataset, len(features) AS width,
        generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS x
    FROM outlier_probes
    WHERE len([v FOR v IN features IF NOT isnan(v)]) = len(features)
)
SELECT
    probe_id, feature_no, dataset, train_mean, train_scale,
    (x - train_mean) / train_scale AS scaled_value
FROM readings
JOIN feature_scales USING (dataset, feature_no, width)
