-- One row per dataset, feature and distinct value, with the counts at or above it.
-- uses: training_values
SELECT
    dataset,
    'x' || feature_no AS model,
    x AS threshold,
    row_number() OVER so_far AS point_no,
    count(*) FILTER (label = 1) AS anomalies,
    count(*) FILTER (label = 0) AS normals,
    sum(anomalies) OVER so_far AS anomalies_through,
    sum(normals) OVER so_far AS normals_through,
    sum(anomalies) OVER curve AS all_anomalies,
    sum(normals) OVER curve AS all_normals
FROM training_values
GROUP BY dataset, feature_no, x
WINDOW curve AS (PARTITION BY dataset, feature_no), so_far AS (curve ORDER BY x DESC)
