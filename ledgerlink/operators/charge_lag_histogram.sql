WITH pairs AS (
  SELECT l.id, any_value(l.date - o.order_date) AS lag
  FROM ledger_now l JOIN order_rows o ON o.account_id = l.account_id AND o.total_charged = l.amount
  WHERE contains(l.account_name, 'AMZ') AND l.amount < 0
  GROUP BY l.id HAVING count(*) = 1
)
SELECT CAST(lag AS INTEGER) AS lag, count(*) AS pairs, count(*) / (SELECT count(*) FROM pairs) AS share,
       lag BETWEEN -5 AND 5 AS within_band
FROM pairs GROUP BY lag
