WITH widths AS (
    SELECT dataset, len(features) AS width
    FROM outlier_samples
    WHERE width > 0
    GROUP BY dataset, width
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, width) = 1
), judged AS (
    SELECT
        sample_id,
        dataset,
        CASE WHEN len(features) = width AND len([x FOR x IN features IF NOT isnan(x)]) = width
            AND NOT isnan(raw_label) THEN raw_label END AS coding
    FROM outlier_samples
    LEFT JOIN widths USING (dataset)
), pairs AS (
    SELECT dataset, min(coding) AS low, max(coding) AS high
    FROM judged
    GROUP BY dataset
    HAVING count(DISTINCT coding) = 2
)
SELECT
    sample_id,
    dataset,
    CASE WHEN coding IS NULL THEN 'BAD_ROW' WHEN low IS NULL THEN 'NOT_BINARY' ELSE 'OK' END
        AS status,
    (coding = CASE WHEN low = -1 AND high = 1 THEN low ELSE high END)::INT AS label
FROM judged
LEFT JOIN pairs USING (dataset)
