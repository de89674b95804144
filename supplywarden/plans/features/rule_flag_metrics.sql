-- uses: flagged_deliveries
SELECT
    flag_name,
    count(*) AS n_rows,
    count(*) FILTER (label = 1) AS n_labelled,
    count(*) FILTER (flag = 1) AS n_flagged,
    count(*) FILTER (flag = 1 AND label = 1) AS true_positives,
    true_positives / greatest(n_flagged, 1) AS flag_precision,
    true_positives / greatest(n_labelled, 1) AS flag_recall,
    true_positives / greatest(n_rows, 1) AS flag_overlap
FROM flagged_deliveries
UNPIVOT (flag FOR flag_name IN (
    anomaly_flag_rule,
    cold_chain_breach, damage_flag, backorder_flag, qty_spike_flag, late_flag_rule
))
GROUP BY flag_name
