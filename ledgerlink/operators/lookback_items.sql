SELECT account_id, file_id, line_no, order_id, order_date, item_total FROM item_lines
WHERE order_date > (SELECT max(order_date) FROM item_lines) - 7
