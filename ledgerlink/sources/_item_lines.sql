-- Typed item lines: newest export file per (account, order), exact money, parsed dates.
SELECT account_id, file_id, line_no, order_id, order_date, title, item_total, item_total_text
FROM (
  SELECT i.account_id, i.file_id, i.line_no, i.order_id, i.title,
         CASE
           WHEN regexp_full_match(i.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
             TRY_CAST(printf('%04d-%02d-%02d',
               2000 + CAST(split_part(i.order_date, '/', 3) AS INTEGER),
               CAST(split_part(i.order_date, '/', 1) AS INTEGER),
               CAST(split_part(i.order_date, '/', 2) AS INTEGER)) AS DATE)
           WHEN regexp_full_match(i.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
             TRY_CAST(printf('%04d-%02d-%02d',
               CAST(split_part(i.order_date, '/', 3) AS INTEGER),
               CAST(split_part(i.order_date, '/', 1) AS INTEGER),
               CAST(split_part(i.order_date, '/', 2) AS INTEGER)) AS DATE)
         END AS order_date,
         CAST(TRY_CAST(replace(replace(i.item_total, '$', ''), ',', '') AS DECIMAL(20,3)) * -1000 AS BIGINT) AS item_total,
         i.item_total AS item_total_text,
         first_value(i.file_id) OVER (PARTITION BY i.account_id, i.order_id
                                      ORDER BY f.modified_at DESC, i.file_id DESC) AS newest_file
  FROM report_items i JOIN report_files f ON f.file_id = i.file_id
  WHERE i.order_id IS NOT NULL AND trim(i.order_id) <> ''
) t
WHERE file_id = newest_file AND order_date IS NOT NULL
