-- uses: delivery_rows
SELECT
    order_row, shipment_row, order_id, supplier_id,
    concat_ws(
        '|',
        CASE WHEN cold_chain_breach = 1 THEN 'COLD_CHAIN' END,
        CASE WHEN damage_flag = 1 THEN 'DAMAGE' END,
        CASE WHEN backorder_flag = 1 THEN 'BACKORDER' END,
        CASE WHEN late_flag = 1 THEN 'OVERDUE' END
    ) AS alert_codes
FROM delivery_rows
WHERE alert_codes <> ''
