WITH u AS (
  SELECT id, memo, flag_color FROM charge_annotations a
  WHERE (SELECT count(*) FROM charge_annotations b WHERE b.id = a.id) = 1
)
SELECT l.id, l.account_id, l.fetched_at, l.date, l.amount,
  CASE WHEN u.id IS NOT NULL THEN u.memo ELSE l.memo END AS memo,
  l.approved,
  CASE WHEN u.id IS NOT NULL THEN u.flag_color ELSE l.flag_color END AS flag_color,
  l.account_name, l.payee_name, l.category_id, l.category_name, l.transfer_transaction_id, l.subtransactions
FROM ledger_now l LEFT JOIN u ON u.id = l.id
