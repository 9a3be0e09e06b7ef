SELECT file_id, line_no,
  CASE
    WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
      TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(order_date, '/', 3) AS INTEGER),
        CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE)
    WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
      TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(order_date, '/', 3) AS INTEGER),
        CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE)
  END AS order_date
FROM report_items
