WITH sets AS (
  SELECT a.account_id, [a.position] AS positions, a.item_total AS total, 1 AS set_size FROM recent_candidates a
  UNION ALL
  SELECT a.account_id, [a.position, b.position], a.item_total + b.item_total, 2
  FROM recent_candidates a JOIN recent_candidates b ON b.account_id = a.account_id AND b.position > a.position
  UNION ALL
  SELECT a.account_id, [a.position, b.position, c.position], a.item_total + b.item_total + c.item_total, 3
  FROM recent_candidates a JOIN recent_candidates b ON b.account_id = a.account_id AND b.position > a.position
  JOIN recent_candidates c ON c.account_id = a.account_id AND c.position > b.position
)
SELECT l.id, l.account_id, l.amount, CAST(s.set_size AS INTEGER) AS set_size, s.positions
FROM ledger_now l JOIN sets s ON s.account_id = l.account_id AND s.total = l.amount
WHERE l.approved = false
