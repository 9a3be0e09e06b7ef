WITH t AS (
  SELECT account_id, id, date, amount, category_name, account_name, transfer_transaction_id FROM ledger_now
  UNION ALL
  SELECT account_id, id, CAST(date AS DATE), amount, category_name, account_name, NULL FROM ledger_register
), c AS (
  SELECT *, year(date) * 12 + month(date) AS m FROM t
  WHERE contains(account_name, 'AMZ') AND amount < 0 AND transfer_transaction_id IS NULL AND NOT EXISTS (
    SELECT 1 FROM order_rows o WHERE o.account_id = t.account_id AND o.total_charged = t.amount
      AND o.order_date BETWEEN t.date - 5 AND t.date + 5)
), r AS (
  SELECT *, m - dense_rank() OVER (PARTITION BY account_id, amount ORDER BY m) AS run FROM c
)
SELECT account_id, amount, CAST(date_trunc('month', min(date)) AS DATE) AS first_month, CAST(count(DISTINCT m) AS INTEGER) AS months,
  count(*) AS charges, max(date) AS last_date, count(*) FILTER (WHERE category_name = 'Uncategorized') AS uncategorized,
  list(id ORDER BY id) AS ids
FROM r GROUP BY account_id, amount, run HAVING count(DISTINCT m) >= 3
