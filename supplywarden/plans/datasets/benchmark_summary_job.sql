-- uses: score_ranking_metrics
SELECT
    dataset, model, anomaly_rate, pr_auc, roc_auc, precision_at_k, k,
    max(roc_auc) OVER (PARTITION BY dataset) AS max_roc_auc,
    count(*) OVER (PARTITION BY dataset) AS n_models
FROM score_ranking_metrics
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY round(pr_auc, 9) DESC, model) = 1
