-- uses: checked_orders
SELECT order_row, order_id, validation_errors, is_valid FROM checked_orders
