WITH checked AS (
  SELECT 'items' AS report_kind, file_id, line_no, account_id, order_id, order_date,
         NOT coalesce(regexp_full_match(item_total, '-?\$[0-9][0-9,]*\.[0-9]{2}'), false) AS money_bad
  FROM report_items
  UNION ALL
  SELECT 'orders', file_id, line_no, account_id, order_id, order_date,
         NOT (coalesce(regexp_full_match(shipping_charge, '-?\$[0-9][0-9,]*\.[0-9]{2}'), false)
          AND coalesce(regexp_full_match(total_promotions, '-?\$[0-9][0-9,]*\.[0-9]{2}'), false)
          AND coalesce(regexp_full_match(total_charged, '-?\$[0-9][0-9,]*\.[0-9]{2}'), false))
  FROM report_orders
), dated AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
        TRY_CAST(printf('%04d-%02d-%02d', 2000 + CAST(split_part(order_date, '/', 3) AS INTEGER),
          CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
        TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(order_date, '/', 3) AS INTEGER),
          CAST(split_part(order_date, '/', 1) AS INTEGER), CAST(split_part(order_date, '/', 2) AS INTEGER)) AS DATE)
    END AS d
  FROM checked
)
SELECT report_kind, file_id, line_no, account_id,
       CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'missing_order_id'
            WHEN d IS NULL THEN 'bad_date'
            WHEN money_bad THEN 'bad_money' END AS reason
FROM dated
WHERE order_id IS NULL OR trim(order_id) = '' OR d IS NULL OR money_bad
