SELECT * FROM ledger_now
