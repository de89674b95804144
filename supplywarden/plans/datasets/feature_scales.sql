-- uses: training_values
SELECT
    dataset,
    feature_no,
    max(feature_no) OVER (PARTITION BY dataset) AS width,
    favg(x) AS train_mean,
    CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS train_scale
FROM training_values
GROUP BY dataset, feature_no
