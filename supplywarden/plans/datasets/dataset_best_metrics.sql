-- uses: score_ranking_metrics
SELECT dataset, max(pr_auc) AS max_pr_auc, max(roc_auc) AS max_roc_auc
FROM score_ranking_metrics
GROUP BY dataset
