WITH u AS (
  SELECT * FROM charge_annotations a
  WHERE (SELECT count(*) FROM charge_annotations b WHERE b.id = a.id) = 1
)
SELECT u.id, u.account_id, u.memo, u.flag_color, l.memo AS current_memo, l.flag_color AS current_flag_color
FROM u JOIN ledger_now l ON l.id = u.id
WHERE u.memo IS DISTINCT FROM l.memo OR u.flag_color IS DISTINCT FROM l.flag_color
