WITH per_file AS (
  SELECT i.account_id, i.order_id, i.file_id, f.modified_at, count(*) AS n,
    list({'d': i.order_date, 't': i.title, 'a': i.item_total} ORDER BY i.order_date NULLS FIRST, i.title NULLS FIRST, i.item_total NULLS FIRST) AS content
  FROM report_items i JOIN report_files f ON f.file_id = i.file_id
  WHERE i.order_id IS NOT NULL
  GROUP BY i.account_id, i.order_id, i.file_id, f.modified_at
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, order_id ORDER BY modified_at DESC, file_id DESC) AS r
  FROM per_file
)
SELECT a.account_id, a.order_id, a.file_id AS newest_file_id, b.file_id AS previous_file_id,
       a.n AS newest_lines, b.n AS previous_lines
FROM ranked a JOIN ranked b ON b.account_id = a.account_id AND b.order_id = a.order_id AND b.r = 2
WHERE a.r = 1 AND a.content IS DISTINCT FROM b.content
