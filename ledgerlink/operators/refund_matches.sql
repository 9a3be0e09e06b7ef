SELECT l.id, l.account_id, l.date, l.amount, i.order_id, i.order_date, i.file_id, i.line_no, i.title
FROM ledger_now l JOIN item_lines i ON i.account_id = l.account_id AND i.item_total = -l.amount
WHERE contains(l.account_name, 'AMZ') AND l.amount > 0 AND i.item_total < 0
  AND l.date >= i.order_date
