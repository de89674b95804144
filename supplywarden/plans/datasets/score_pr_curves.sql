-- uses: score_steps
SELECT
    dataset, model, point_no, threshold,
    anomalies_through / (anomalies_through + normals_through) AS precision_at,
    anomalies_through / all_anomalies AS recall_at,
    all_anomalies / (all_anomalies + all_normals) AS baseline
FROM score_steps
UNION ALL
SELECT dataset, model, 0, NULL, 1, 0, all_anomalies / (all_anomalies + all_normals)
FROM score_steps
WHERE point_no = 1
