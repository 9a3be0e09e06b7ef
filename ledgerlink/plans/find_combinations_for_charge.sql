-- The charge searched: the most negative open shop-card charge (ties to the
-- smaller id) of the account with the most open shop-card charges (ties to
-- the smaller account id).
WITH open AS (
  SELECT * FROM ledger_now WHERE contains(account_name, 'AMZ') AND approved = false
), acct AS (
  SELECT account_id FROM open GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1
), pick AS (
  SELECT o.account_id, o.amount FROM open o JOIN acct USING (account_id) ORDER BY o.amount, o.id LIMIT 1
), c AS (SELECT r.* FROM recent_candidates r JOIN pick USING (account_id)),
sets AS (
  SELECT [a.position] AS positions, [a.order_id] AS order_ids, [a.item_total] AS item_totals,
         a.item_total AS total FROM c a
  UNION ALL
  SELECT [a.position, b.position], [a.order_id, b.order_id], [a.item_total, b.item_total],
         a.item_total + b.item_total
  FROM c a JOIN c b ON b.position > a.position
  UNION ALL
  SELECT [a.position, b.position, d.position], [a.order_id, b.order_id, d.order_id],
         [a.item_total, b.item_total, d.item_total], a.item_total + b.item_total + d.item_total
  FROM c a JOIN c b ON b.position > a.position JOIN c d ON d.position > b.position
  UNION ALL
  SELECT [a.position, b.position, d.position, e.position], [a.order_id, b.order_id, d.order_id, e.order_id],
         [a.item_total, b.item_total, d.item_total, e.item_total],
         a.item_total + b.item_total + d.item_total + e.item_total
  FROM c a JOIN c b ON b.position > a.position JOIN c d ON d.position > b.position
  JOIN c e ON e.position > d.position
  UNION ALL
  SELECT [a.position, b.position, d.position, e.position, g.position],
         [a.order_id, b.order_id, d.order_id, e.order_id, g.order_id],
         [a.item_total, b.item_total, d.item_total, e.item_total, g.item_total],
         a.item_total + b.item_total + d.item_total + e.item_total + g.item_total
  FROM c a JOIN c b ON b.position > a.position JOIN c d ON d.position > b.position
  JOIN c e ON e.position > d.position JOIN c g ON g.position > e.position
), hits AS (SELECT s.* FROM sets s, pick WHERE s.total = pick.amount)
SELECT CAST(row_number() OVER (ORDER BY len(positions), positions) AS INTEGER) AS rank,
       CAST(len(positions) AS INTEGER) AS set_size, positions, order_ids, item_totals
FROM hits
