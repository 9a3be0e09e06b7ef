WITH open AS (
  SELECT l.* FROM ledger_now l
  WHERE contains(l.account_name, 'AMZ') AND l.approved = false
    AND NOT EXISTS (SELECT 1 FROM order_rows o WHERE o.account_id = l.account_id AND o.total_charged = l.amount)
), orders AS (
  SELECT account_id, order_id, count(*) AS n, min(order_date) AS d, min(file_id) AS file_id
  FROM item_lines GROUP BY account_id, order_id
), priced AS (SELECT * FROM item_lines WHERE item_total IS NOT NULL),
sets AS (
  SELECT a.account_id, a.order_id, [a.line_no] AS lines, a.item_total AS total, 1 AS k FROM priced a
  UNION ALL
  SELECT a.account_id, a.order_id, [a.line_no, b.line_no], a.item_total + b.item_total, 2
  FROM priced a JOIN priced b ON b.account_id = a.account_id AND b.order_id = a.order_id AND b.line_no > a.line_no
  UNION ALL
  SELECT a.account_id, a.order_id, [a.line_no, b.line_no, c.line_no], a.item_total + b.item_total + c.item_total, 3
  FROM priced a JOIN priced b ON b.account_id = a.account_id AND b.order_id = a.order_id AND b.line_no > a.line_no
  JOIN priced c ON c.account_id = a.account_id AND c.order_id = a.order_id AND c.line_no > b.line_no
)
SELECT c.id, c.account_id, c.amount, s.order_id, o.file_id, s.lines
FROM open c JOIN sets s ON s.account_id = c.account_id AND s.total = c.amount
JOIN orders o ON o.account_id = s.account_id AND o.order_id = s.order_id
WHERE s.k < o.n AND c.date BETWEEN o.d - 5 AND o.d + 5
