SELECT c.account_id, c.id, l.date, c.amount,
       CAST((SELECT max(date) FROM ledger_now) - l.date AS INTEGER) AS age_days
FROM cascade_methods c JOIN ledger_now l ON l.id = c.id
WHERE c.method = 'none' AND l.date <= (SELECT max(date) FROM ledger_now) - 14
