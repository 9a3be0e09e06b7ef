WITH charges AS (
  SELECT * FROM ledger_now
  WHERE account_name = 'AMZ Card' AND approved = false
    AND NOT coalesce(contains(payee_name, 'Transfer'), false)
    AND date >= (SELECT max(date) FROM ledger_now) - 40
), c AS (SELECT * FROM recent_candidates),
sets AS (
  SELECT a.account_id, [a.position] AS positions, [a.order_id] AS order_ids, [a.title] AS titles,
         a.item_total AS total, 1 AS k FROM c a
  UNION ALL
  SELECT a.account_id, [a.position, b.position], [a.order_id, b.order_id], [a.title, b.title],
         a.item_total + b.item_total, 2
  FROM c a JOIN c b ON b.account_id = a.account_id AND b.position > a.position
  UNION ALL
  SELECT a.account_id, [a.position, b.position, d.position], [a.order_id, b.order_id, d.order_id],
         [a.title, b.title, d.title], a.item_total + b.item_total + d.item_total, 3
  FROM c a JOIN c b ON b.account_id = a.account_id AND b.position > a.position
  JOIN c d ON d.account_id = a.account_id AND d.position > b.position
), found AS (
  SELECT h.account_id, h.id, h.amount, CAST(s.k AS INTEGER) AS set_size, s.positions, s.order_ids, s.titles
  FROM charges h JOIN sets s ON s.account_id = h.account_id AND s.total = h.amount
)
SELECT * FROM found
UNION ALL
SELECT account_id, id, amount, 0, []::INTEGER[], []::VARCHAR[], []::VARCHAR[]
FROM charges h WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.id = h.id)
