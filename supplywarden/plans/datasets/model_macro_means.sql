-- uses: score_ranking_metrics
SELECT
    model,
    count(*) AS n_datasets,
    avg(m.pr_auc) AS pr_auc,
    avg(roc_auc) AS roc_auc,
    avg(precision_at_k) AS precision_at_k,
    row_number() OVER (ORDER BY round(avg(m.pr_auc), 9) DESC, model) AS model_rank
FROM score_ranking_metrics m
GROUP BY model
