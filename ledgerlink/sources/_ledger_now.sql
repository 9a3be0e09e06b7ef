-- Current ledger: newest version of each transaction id, deleted ones dropped.
SELECT id, account_id, fetched_at, CAST(date AS DATE) AS date, amount, memo, approved, flag_color,
       account_name, payee_name, category_id, category_name, transfer_transaction_id, subtransactions
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ledger_txns
) t
WHERE rn = 1 AND NOT deleted
