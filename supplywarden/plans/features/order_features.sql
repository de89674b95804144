-- uses: flagged_deliveries
WITH medians AS (
    SELECT median(COLUMNS('^(lead_time|qty_(mean|std|z|q995)|lt_)')::DOUBLE) FROM flagged_deliveries
)
SELECT
    order_row, shipment_row, order_id, pharmacy_id, supplier_id, product_id, order_date,
    order_qty, unit_price,
    coalesce(d.lead_time, m.lead_time) AS lead_time,
    on_time, fill_rate, backorder_flag, cold_chain_breach, damage_flag,
    coalesce(d.qty_mean_7d, m.qty_mean_7d) AS qty_mean_7d,
    coalesce(d.qty_mean_30d, m.qty_mean_30d) AS qty_mean_30d,
    coalesce(d.qty_std_30d, m.qty_std_30d) AS qty_std_30d,
    coalesce(d.qty_z_30d, m.qty_z_30d) AS qty_z_30d,
    coalesce(d.qty_q995_30d, m.qty_q995_30d) AS qty_q995_30d,
    qty_spike_flag,
    coalesce(d.lt_mean_30d_supplier, m.lt_mean_30d_supplier) AS lt_mean_30d_supplier,
    coalesce(d.lt_std_30d_supplier, m.lt_std_30d_supplier) AS lt_std_30d_supplier,
    coalesce(d.lt_z_30d_supplier, m.lt_z_30d_supplier) AS lt_z_30d_supplier,
    coalesce(d.lt_q995_30d_supplier, m.lt_q995_30d_supplier) AS lt_q995_30d_supplier,
    late_flag_rule
FROM flagged_deliveries d, medians m
