WITH u AS (
  SELECT account_id, id, memo, flag_color FROM charge_annotations a
  WHERE (SELECT count(*) FROM charge_annotations b WHERE b.id = a.id) = 1
), r AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY account_id ORDER BY id) - 1) // 500 AS INTEGER) AS batch FROM u
)
SELECT account_id, batch, CAST(count(*) AS INTEGER) AS update_count,
  to_json({'transactions': list({'id': id, 'memo': memo, 'flag_color': flag_color} ORDER BY id)}) AS payload
FROM r GROUP BY account_id, batch
