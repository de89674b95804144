-- uses: checked_orders
WITH failures AS (
    SELECT
        nullif(supplier_id, '') AS supplier,
        validation_errors,
        count(*) OVER (PARTITION BY nullif(supplier_id, '')) AS n_rows
    FROM checked_orders
    QUALIFY NOT is_valid
)
SELECT
    supplier AS supplier_id,
    error_code,
    count(*) AS n_failed,
    count(*) FILTER (validation_errors = error_code) AS n_only_error,
    n_rows,
    count(*) / n_rows AS failure_rate
FROM failures, unnest(string_split(validation_errors, '|')) AS codes(error_code)
GROUP BY supplier, error_code, n_rows
