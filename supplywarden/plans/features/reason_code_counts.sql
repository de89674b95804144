-- uses: rule_anomalies
WITH explained AS (
    SELECT supplier_id, label, reason_codes, count(*) OVER (PARTITION BY supplier_id) AS total
    FROM rule_anomalies
    JOIN valid_orders USING (order_row)
)
SELECT
    supplier_id,
    reason_code,
    count(*) AS n_rows,
    count(*) FILTER (reason_codes = reason_code) AS n_alone,
    count(*) FILTER (label = 1) AS n_labelled,
    count(*) / total AS row_share
FROM explained, unnest(string_split(reason_codes, '|')) AS codes(reason_code)
WHERE reason_code <> ''
GROUP BY supplier_id, reason_code, total
