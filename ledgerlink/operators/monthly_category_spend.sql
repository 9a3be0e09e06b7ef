WITH per AS (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category_name,
         sum(amount) AS amount, count(*) AS transactions
  FROM ledger_now
  WHERE contains(account_name, 'AMZ') AND approved AND amount < 0
  GROUP BY account_id, CAST(date_trunc('month', date) AS DATE), category_name
)
SELECT account_id, month, category_name, CAST(amount AS BIGINT) AS amount, transactions,
       amount / sum(amount) OVER (PARTITION BY account_id, month) AS share
FROM per
