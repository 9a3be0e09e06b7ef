WITH candidates AS (
  SELECT * FROM report_files
  WHERE regexp_full_match(file_name,
    '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}_to_[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}( \([0-9]+\))?\.csv')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, report_kind ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM candidates
), counts AS (
  SELECT 'items' AS report_kind, file_id, count(*) AS n FROM report_items GROUP BY file_id
  UNION ALL
  SELECT 'orders', file_id, count(*) FROM report_orders GROUP BY file_id
)
SELECT r.account_id, r.report_kind, r.file_id, r.file_name, r.modified_at,
       CAST(coalesce(c.n, 0) AS BIGINT) AS line_count
FROM ranked r LEFT JOIN counts c ON c.file_id = r.file_id AND c.report_kind = r.report_kind
WHERE r.rn = 1
