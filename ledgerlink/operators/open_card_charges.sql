SELECT id, account_id, date, amount, account_name, payee_name, memo FROM ledger_now
WHERE contains(account_name, 'AMZ') AND approved = false
