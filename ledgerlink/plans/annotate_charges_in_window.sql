WITH memos AS (
  SELECT account_id, order_date, order_id,
    CASE WHEN n = 1 THEN substr(coalesce(lines[1].title, ''), 1, 35) || '...'
         ELSE '(' || n || '): [' ||
           array_to_string(list_transform(lines, lambda x: coalesce(x.amount_text, '')), '; ') || ']; [' ||
           array_to_string(list_transform(lines, lambda x: substr(coalesce(x.title, ''), 1, 35) || '...'), '; ') ||
           ']' END AS memo
  FROM item_memo_lines
), orows AS (
  SELECT o.account_id, o.order_id, o.order_date, o.total_charged, m.memo
  FROM order_rows o LEFT JOIN memos m USING (account_id, order_date, order_id)
), charges AS (
  SELECT l.* FROM ledger_now l
  JOIN (SELECT account_id, min(order_date) AS e FROM item_lines GROUP BY account_id) b USING (account_id)
  WHERE contains(l.account_name, 'AMZ') AND l.approved = false AND l.date >= b.e - 10
), pairs AS (
  SELECT c.account_id, c.id, c.date, c.amount, o.order_id, min(o.order_date) AS order_date, min(o.memo) AS memo
  FROM charges c JOIN orows o ON o.account_id = c.account_id AND o.total_charged = c.amount
    AND c.date BETWEEN o.order_date - 5 AND o.order_date + 5
  GROUP BY c.account_id, c.id, c.date, c.amount, o.order_id
), rows AS (
  SELECT account_id, id, date, amount, order_id, order_date, memo FROM pairs
  UNION ALL
  SELECT account_id, id, date, amount, NULL, NULL, NULL FROM charges c
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.id = c.id)
)
SELECT account_id, id, date, amount, order_id, order_date, memo,
  CASE WHEN memo IS NULL THEN 'red' END AS flag_color,
  CAST(NULL AS VARCHAR) AS category_id, CAST(NULL AS VARCHAR) AS category_name
FROM rows
