WITH sets AS (
  SELECT a.account_id, a.item_total AS total FROM recent_candidates a
  UNION ALL
  SELECT a.account_id, a.item_total + b.item_total
  FROM recent_candidates a JOIN recent_candidates b ON b.account_id = a.account_id AND b.position > a.position
  UNION ALL
  SELECT a.account_id, a.item_total + b.item_total + c.item_total
  FROM recent_candidates a JOIN recent_candidates b ON b.account_id = a.account_id AND b.position > a.position
  JOIN recent_candidates c ON c.account_id = a.account_id AND c.position > b.position
)
SELECT l.id, l.account_id, l.date, l.amount FROM ledger_now l
WHERE l.approved = false
  AND NOT EXISTS (SELECT 1 FROM sets s WHERE s.account_id = l.account_id AND s.total = l.amount)
