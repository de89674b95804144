-- uses: checked_orders
SELECT
    received_at::DATE AS received_date,
    count(*) FILTER (is_valid) AS n_accepted,
    count(*) FILTER (NOT is_valid) AS n_quarantined,
    coalesce(sum(len(string_split(validation_errors, '|'))) FILTER (NOT is_valid), 0)::BIGINT
        AS n_errors,
    count(*) FILTER (is_valid AND ordered_on < received_at::DATE) AS n_late
FROM checked_orders
GROUP BY received_date
