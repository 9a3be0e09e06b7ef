-- Typed order charge rows: newest export file per (account, order), milliunit money.
SELECT account_id, file_id, line_no, order_id, order_date, shipping_charge, total_promotions, total_charged
FROM (
  SELECT o.account_id, o.file_id, o.line_no, o.order_id,
         CASE
           WHEN regexp_full_match(o.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
             TRY_CAST(printf('%04d-%02d-%02d',
               2000 + CAST(split_part(o.order_date, '/', 3) AS INTEGER),
               CAST(split_part(o.order_date, '/', 1) AS INTEGER),
               CAST(split_part(o.order_date, '/', 2) AS INTEGER)) AS DATE)
           WHEN regexp_full_match(o.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
             TRY_CAST(printf('%04d-%02d-%02d',
               CAST(split_part(o.order_date, '/', 3) AS INTEGER),
               CAST(split_part(o.order_date, '/', 1) AS INTEGER),
               CAST(split_part(o.order_date, '/', 2) AS INTEGER)) AS DATE)
         END AS order_date,
         CAST(TRY_CAST(replace(replace(o.shipping_charge, '$', ''), ',', '') AS DECIMAL(20,3)) * -1000 AS BIGINT) AS shipping_charge,
         CAST(TRY_CAST(replace(replace(o.total_promotions, '$', ''), ',', '') AS DECIMAL(20,3)) * -1000 AS BIGINT) AS total_promotions,
         CAST(TRY_CAST(replace(replace(o.total_charged, '$', ''), ',', '') AS DECIMAL(20,3)) * -1000 AS BIGINT) AS total_charged,
         first_value(o.file_id) OVER (PARTITION BY o.account_id, o.order_id
                                      ORDER BY f.modified_at DESC, o.file_id DESC) AS newest_file
  FROM report_orders o JOIN report_files f ON f.file_id = o.file_id
  WHERE o.order_id IS NOT NULL AND trim(o.order_id) <> ''
) t
WHERE file_id = newest_file AND order_date IS NOT NULL
