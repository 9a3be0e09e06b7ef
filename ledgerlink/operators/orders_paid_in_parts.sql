WITH o AS (
  SELECT account_id, order_id, min(order_date) AS order_date, sum(total_charged) AS total FROM order_rows
  GROUP BY account_id, order_id HAVING count(*) = count(total_charged) AND sum(total_charged) < 0
), c AS (
  SELECT o.account_id, o.order_id, o.order_date, o.total, l.id, l.date, l.amount, abs(l.date - o.order_date) AS apart
  FROM o JOIN ledger_now l ON l.account_id = o.account_id AND l.date BETWEEN o.order_date - 5 AND o.order_date + 5
  WHERE contains(l.account_name, 'AMZ') AND l.amount < 0
), p AS (
  SELECT account_id, order_id, order_date, total, 1 AS n, apart, [id] AS ids, [date] AS dates, [amount] AS amounts FROM c WHERE amount = total
  UNION ALL
  SELECT a.account_id, a.order_id, a.order_date, a.total, 2, a.apart + b.apart, [a.id, b.id], [a.date, b.date], [a.amount, b.amount]
  FROM c a JOIN c b ON b.account_id = a.account_id AND b.order_id = a.order_id AND b.id > a.id WHERE a.amount + b.amount = a.total
  UNION ALL
  SELECT a.account_id, a.order_id, a.order_date, a.total, 3, a.apart + b.apart + d.apart, [a.id, b.id, d.id], [a.date, b.date, d.date],
    [a.amount, b.amount, d.amount]
  FROM c a JOIN c b ON b.account_id = a.account_id AND b.order_id = a.order_id AND b.id > a.id
  JOIN c d ON d.account_id = a.account_id AND d.order_id = a.order_id AND d.id > b.id WHERE a.amount + b.amount + d.amount = a.total
)
SELECT account_id, order_id, order_date, CAST(total AS BIGINT) AS total_charged, ids, dates, amounts FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, order_id ORDER BY n, apart, ids) AS r FROM p
) WHERE r = 1 AND n > 1
