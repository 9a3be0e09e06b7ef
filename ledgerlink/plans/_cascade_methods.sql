-- Each open shop-card charge with the first rule that explains it and its candidate count.
WITH charges AS (
  SELECT * FROM ledger_now WHERE contains(account_name, 'AMZ') AND approved = false
), sets AS (
  SELECT a.account_id, a.item_total AS total FROM recent_candidates a
  UNION ALL
  SELECT a.account_id, a.item_total + b.item_total
  FROM recent_candidates a JOIN recent_candidates b ON b.account_id = a.account_id AND b.position > a.position
  UNION ALL
  SELECT a.account_id, a.item_total + b.item_total + c.item_total
  FROM recent_candidates a JOIN recent_candidates b ON b.account_id = a.account_id AND b.position > a.position
  JOIN recent_candidates c ON c.account_id = a.account_id AND c.position > b.position
), counted AS (
  SELECT c.account_id, c.id, c.amount,
    (SELECT count(DISTINCT o.order_id) FROM order_rows o WHERE o.account_id = c.account_id
       AND o.total_charged = c.amount AND c.date BETWEEN o.order_date - 5 AND o.order_date + 5) AS w,
    (SELECT count(DISTINCT o.order_id) FROM order_rows o WHERE o.account_id = c.account_id
       AND o.total_charged = c.amount) AS a,
    (SELECT count(*) FROM sets s WHERE s.account_id = c.account_id AND s.total = c.amount) AS k
  FROM charges c
)
SELECT account_id, id, amount,
  CASE WHEN w > 0 THEN 'window' WHEN a > 0 THEN 'amount' WHEN k > 0 THEN 'combination' ELSE 'none' END AS method,
  CAST(CASE WHEN w > 0 THEN w WHEN a > 0 THEN a WHEN k > 0 THEN k ELSE 0 END AS BIGINT) AS candidate_count
FROM counted
