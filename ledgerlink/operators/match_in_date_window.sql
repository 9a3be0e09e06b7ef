SELECT l.id, l.account_id, l.date, l.amount, o.order_id, o.order_date, o.total_charged, o.file_id, o.line_no
FROM ledger_now l LEFT JOIN order_rows o ON o.account_id = l.account_id AND o.total_charged = l.amount
  AND l.date BETWEEN o.order_date - 5 AND o.order_date + 5
