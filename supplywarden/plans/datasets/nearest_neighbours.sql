-- uses: training_vectors, standardize_probes
WITH probes AS (
    SELECT probe_id, dataset, list(scaled_value ORDER BY feature_no) AS reading
    FROM standardize_probes
    GROUP BY ALL
), pairs AS (
    SELECT probe_id, dataset, sample_id, list_distance(reading, vector) AS distance, label, k
    FROM probes
    JOIN training_vectors USING (dataset)
)
SELECT
    probe_id,
    (row_number() OVER (PARTITION BY probe_id ORDER BY distance, sample_id))::INT AS neighbour_rank,
    dataset, sample_id, distance, label
FROM pairs
QUALIFY neighbour_rank <= k
