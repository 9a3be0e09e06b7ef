SELECT id, account_id, date, amount, category_name, approved FROM ledger_now
WHERE contains(account_name, 'AMZ') AND category_name = 'Uncategorized' AND transfer_transaction_id IS NULL
