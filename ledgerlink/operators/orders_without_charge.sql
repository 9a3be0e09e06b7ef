SELECT o.account_id, o.file_id, o.line_no, o.order_id, o.order_date, o.total_charged FROM order_rows o
WHERE o.total_charged IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ledger_now l WHERE contains(l.account_name, 'AMZ') AND l.account_id = o.account_id
    AND l.amount = o.total_charged AND l.date BETWEEN o.order_date - 5 AND o.order_date + 5)
