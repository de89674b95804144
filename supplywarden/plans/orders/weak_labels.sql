-- uses: dated_shipments
WITH pairs AS (
    SELECT
        order_row, lead_time, cold_chain_ok, delivered_qty,
        CASE WHEN NOT isnan(order_qty) THEN order_qty END AS qty
    FROM fact_orders_daily o
    LEFT JOIN dated_shipments s ON s.order_id = nullif(o.order_id, '')
), cutoffs AS (
    SELECT
        quantile_cont(qty, 0.995) AS qty_cutoff,
        quantile_cont(lead_time::DOUBLE, 0.995) AS lead_cutoff
    FROM pairs
), typed AS (
    SELECT
        order_row,
        CASE
            WHEN bool_or(cold_chain_ok = 0) THEN 'COLD_CHAIN'
            WHEN bool_or(lead_time > lead_cutoff) THEN 'LATE_DELIVERY'
            WHEN bool_or(qty > qty_cutoff) THEN 'QTY_SPIKE'
            WHEN bool_or(delivered_qty < qty) THEN 'BACKORDER'
            ELSE ''
        END AS weak_type,
        qty_cutoff,
        lead_cutoff
    FROM pairs, cutoffs
    GROUP BY ALL
)
SELECT order_row, (weak_type <> '')::INT AS weak_flag, weak_type, qty_cutoff, lead_cutoff FROM typed
