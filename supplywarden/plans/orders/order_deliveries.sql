-- uses: delivery_rows
SELECT * EXCLUDE (label, order_channel, cold_chain_ok) FROM delivery_rows
