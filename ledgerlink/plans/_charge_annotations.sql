-- Open shop-card charges since 7 days before the account's first item, each
-- with the list-style memo of every distinct equal-amount order; unmatched
-- charges get one flagged row.
WITH memos AS (
  SELECT account_id, order_date, order_id,
    CASE WHEN n = 1 THEN substr(coalesce(lines[1].title, ''), 1, 35) || '...'
         ELSE '(' || n || '): [' ||
           array_to_string(list_transform(lines, lambda x: coalesce(CAST(x.amount AS VARCHAR), '')), ', ') ||
           '] -- [' ||
           array_to_string(list_transform(lines, lambda x: '''' || substr(coalesce(x.title, ''), 1, 35) || '...'''), ', ') ||
           ']' END AS memo
  FROM item_memo_lines
), orows AS (
  SELECT o.account_id, o.order_id, o.total_charged, m.memo
  FROM order_rows o JOIN memos m USING (account_id, order_date, order_id)
), charges AS (
  SELECT l.* FROM ledger_now l
  JOIN (SELECT account_id, min(order_date) AS e FROM item_lines GROUP BY account_id) b USING (account_id)
  WHERE contains(l.account_name, 'AMZ') AND l.approved = false AND l.date >= b.e - 7
), pairs AS (
  SELECT c.account_id, c.id, c.date, c.amount, o.order_id, min(o.memo) AS memo
  FROM charges c JOIN orows o ON o.account_id = c.account_id AND o.total_charged = c.amount
  GROUP BY c.account_id, c.id, c.date, c.amount, o.order_id
)
SELECT account_id, id, date, amount, order_id, memo, CAST(NULL AS VARCHAR) AS flag_color,
       count(*) OVER (PARTITION BY id) AS candidate_count
FROM pairs
UNION ALL
SELECT account_id, id, date, amount, NULL, 'No match found', 'red', 0
FROM charges c WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.id = c.id)
