SELECT account_id, file_id, line_no, order_id, order_date, item_total FROM item_lines i
WHERE NOT EXISTS (SELECT 1 FROM order_rows o WHERE o.account_id = i.account_id AND o.order_id = i.order_id)
