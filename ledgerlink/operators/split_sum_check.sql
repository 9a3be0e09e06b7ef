SELECT id, account_id, amount,
  CAST(coalesce(list_sum(list_transform(subtransactions, lambda x: x.amount)), 0) AS BIGINT) AS line_sum,
  CAST(len(subtransactions) AS INTEGER) AS line_count
FROM ledger_now
WHERE len(subtransactions) > 0 AND (
  list_count(list_transform(subtransactions, lambda x: x.amount)) < len(subtransactions)
  OR coalesce(list_sum(list_transform(subtransactions, lambda x: x.amount)), 0) <> amount)
