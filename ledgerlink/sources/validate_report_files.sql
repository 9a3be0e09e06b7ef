WITH named AS (
  SELECT file_id, account_id, report_kind,
    CASE WHEN regexp_full_match(file_name,
      '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}_to_[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}( \([0-9]+\))?\.csv')
      THEN CAST(strptime(substr(file_name, 1, 11), '%d-%b-%Y') AS DATE) END AS period_start,
    CASE WHEN regexp_full_match(file_name,
      '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}_to_[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}( \([0-9]+\))?\.csv')
      THEN CAST(strptime(substr(file_name, 16, 11), '%d-%b-%Y') AS DATE) END AS period_end
  FROM report_files
), lines AS (
  SELECT 'items' AS report_kind, file_id, order_date FROM report_items
  UNION ALL
  SELECT 'orders', file_id, order_date FROM report_orders
), dated AS (
  SELECT report_kind, file_id,
    CASE
      WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
        TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(order_date, '/', 3) AS INTEGER),
          CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
        TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(order_date, '/', 3) AS INTEGER),
          CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE)
    END AS d
  FROM lines
)
SELECT n.file_id, n.account_id, n.report_kind, n.period_start, n.period_end,
       count(l.file_id) AS line_count,
       count(l.file_id) FILTER (WHERE l.d IS NULL) AS bad_dates,
       min(l.d) AS min_date, max(l.d) AS max_date,
       CASE WHEN n.period_start IS NULL OR n.period_end IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE l.d < n.period_start OR l.d > n.period_end) END AS outside
FROM named n LEFT JOIN dated l ON l.file_id = n.file_id AND l.report_kind = n.report_kind
GROUP BY n.file_id, n.account_id, n.report_kind, n.period_start, n.period_end
