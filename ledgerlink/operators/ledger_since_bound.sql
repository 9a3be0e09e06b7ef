SELECT l.id, l.account_id, l.date, l.amount FROM ledger_now l
JOIN (SELECT account_id, min(order_date) AS e FROM item_lines GROUP BY account_id) b USING (account_id)
WHERE l.date >= b.e - 7
