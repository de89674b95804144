-- uses: flagged_deliveries
SELECT
    (row_number() OVER (ORDER BY pharmacy_id, product_id, order_date, order_row, shipment_row))::INT
        AS list_position,
    order_row, shipment_row, order_date, order_id, supplier_id, pharmacy_id, product_id,
    concat_ws(
        '|',
        CASE WHEN cold_chain_breach = 1 THEN 'COLD_CHAIN' END,
        CASE WHEN damage_flag = 1 THEN 'DAMAGE' END,
        CASE WHEN backorder_flag = 1 THEN 'BACKORDER' END,
        CASE WHEN qty_spike_flag = 1 THEN 'QTY_SPIKE' END,
        CASE WHEN late_flag_rule = 1 THEN 'LATE_DELIVERY' END
    ) AS reason_codes_rule
FROM flagged_deliveries
WHERE anomaly_flag_rule = 1
QUALIFY list_position <= 300
