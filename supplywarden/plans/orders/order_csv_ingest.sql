WITH split AS (
    SELECT
        line_id,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){12}') AS has_twelve_fields,
        [
            CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS unquoted
    FROM order_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
), cleaned AS (
    SELECT
        *, [CASE WHEN x NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN x END FOR x IN unquoted] AS v
    FROM split
), judged AS (
    SELECT
        line_id,
        CASE WHEN has_twelve_fields
            AND coalesce(regexp_full_match(v[6], '-?\d+(\.\d+)?'), true)
            AND coalesce(regexp_full_match(v[7], '-?\d+(\.\d+)?'), true)
            AND (v[10] IS NULL
                OR regexp_full_match(v[10], '-?\d+') AND try_cast(v[10] AS INT) IS NOT NULL)
            AND (v[11] IS NULL
                OR regexp_full_match(v[11], '-?\d+') AND try_cast(v[11] AS INT) IS NOT NULL)
            THEN v END AS f
    FROM cleaned
)
SELECT
    line_id, f[1] AS order_date, f[2] AS order_id, f[3] AS pharmacy_id, f[4] AS supplier_id,
    f[5] AS product_id, f[6]::DOUBLE AS order_qty, f[7]::DOUBLE AS unit_price,
    f[8] AS requested_delivery_date, f[9] AS order_channel, f[10]::INT AS is_priority,
    f[11]::INT AS anomaly_flag_gen, f[12] AS anomaly_type_gen, f IS NULL AS is_malformed
FROM judged
