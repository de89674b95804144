-- uses: delivery_rows
WITH timed AS (
    SELECT *, avg(lead_time) OVER (PARTITION BY supplier_id) AS usual_lead_time
    FROM delivery_rows
    WHERE lead_time IS NOT NULL
), starts AS (
    SELECT DISTINCT supplier_id, order_date AS window_start FROM timed
)
SELECT
    supplier_id,
    window_start,
    count(*) AS n_orders,
    avg(lead_time) AS mean_lead_time,
    usual_lead_time,
    round(fsum(lead_time - usual_lead_time), 6) AS excess_days,
    avg(backorder_flag) AS backorder_rate
FROM starts
JOIN timed USING (supplier_id)
WHERE order_date BETWEEN window_start AND window_start + 9
GROUP BY supplier_id, window_start, usual_lead_time
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY excess_days DESC, window_start) = 1
