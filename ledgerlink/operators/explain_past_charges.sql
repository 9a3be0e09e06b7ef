WITH c AS (
  SELECT l.id, l.account_id, l.date, l.amount, i.order_id, i.title, i.item_total AS price,
    CAST(row_number() OVER (PARTITION BY l.id ORDER BY i.order_date DESC, i.order_id, i.line_no, i.item_total, i.title NULLS FIRST) - 1 AS INTEGER) AS p
  FROM ledger_now l JOIN item_lines i ON i.account_id = l.account_id AND i.order_date > l.date - 15 AND i.order_date <= l.date
  WHERE contains(l.account_name, 'AMZ') AND l.approved = false AND NOT coalesce(contains(l.payee_name, 'Transfer'), false)
    AND i.item_total IS NOT NULL
  QUALIFY p < 30
)
SELECT account_id, id, date, amount, 1 AS set_size, [p] AS positions, [order_id] AS order_ids, [title] AS titles
FROM c WHERE price = amount
UNION ALL
SELECT a.account_id, a.id, a.date, a.amount, 2, [a.p, b.p], [a.order_id, b.order_id], [a.title, b.title]
FROM c a JOIN c b ON b.id = a.id AND b.p > a.p WHERE a.price + b.price = a.amount
UNION ALL
SELECT a.account_id, a.id, a.date, a.amount, 3, [a.p, b.p, d.p], [a.order_id, b.order_id, d.order_id], [a.title, b.title, d.title]
FROM c a JOIN c b ON b.id = a.id AND b.p > a.p JOIN c d ON d.id = a.id AND d.p > b.p
WHERE a.price + b.price + d.price = a.amount
