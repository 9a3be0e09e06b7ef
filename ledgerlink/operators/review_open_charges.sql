SELECT account_id, id, date, amount, CAST(CAST(amount AS DECIMAL(20,0)) / -1000 AS DECIMAL(18,3)) AS dollars,
       payee_name, memo
FROM ledger_now
WHERE date >= (SELECT max(date) FROM ledger_now) - 40
  AND account_name = 'AMZ Card' AND approved = false AND payee_name IS DISTINCT FROM 'Shop Marketplace'
