-- uses: score_steps
WITH areas AS (
    SELECT
        dataset,
        model,
        sum(anomalies) / sum(anomalies + normals) AS anomaly_rate,
        sum(anomalies * (all_normals - normals_through + normals / 2) / all_anomalies / all_normals)
            AS roc_auc,
        sum(anomalies / all_anomalies * anomalies_through / (anomalies_through + normals_through))
            AS pr_auc
    FROM score_steps
    GROUP BY ALL
), audited AS (
    SELECT dataset, feature_no, label, greatest(10, sum(label) OVER curve)::BIGINT AS k
    FROM training_values
    WINDOW curve AS (PARTITION BY dataset, feature_no)
    QUALIFY row_number() OVER (curve ORDER BY x DESC, sample_id) <= k
), audits AS (
    SELECT dataset, 'x' || feature_no AS model, avg(label) AS precision_at_k, k
    FROM audited
    GROUP BY ALL
)
SELECT * FROM areas JOIN audits USING (dataset, model)
