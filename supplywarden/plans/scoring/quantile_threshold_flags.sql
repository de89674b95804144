-- uses: valid_orders
WITH scored AS (
    SELECT
        order_row,
        CASE WHEN order_date < DATE '2024-02-01' THEN 'train' ELSE 'test' END AS split,
        order_qty * unit_price AS score,
        label
    FROM valid_orders
), learned AS (
    SELECT
        CASE WHEN count(*) > 0 THEN least(greatest(avg(label), 0.001), 0.5) END
            AS contamination_used,
        list(score ORDER BY score) AS scores,
        (count(*) - 1) * (1 - contamination_used) AS place
    FROM scored
    WHERE split = 'train'
), cut AS (
    SELECT
        contamination_used,
        scores[floor(place)::BIGINT + 1] AS below,
        below + (scores[ceil(place)::BIGINT + 1] - below) * (place - floor(place))
            AS threshold_train
    FROM learned
)
SELECT
    order_row, split, score, contamination_used, threshold_train,
    coalesce(score >= threshold_train, false)::INT AS anomaly_flag
FROM scored, cut
