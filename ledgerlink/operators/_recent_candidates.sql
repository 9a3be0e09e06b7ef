-- Each account's 30 newest priced item lines; position 0 is the newest.
SELECT account_id, CAST(rn - 1 AS INTEGER) AS position, file_id, line_no, order_id, order_date, title, item_total
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY order_date DESC, order_id ASC, line_no ASC) AS rn
  FROM item_lines WHERE item_total IS NOT NULL
) t WHERE rn <= 30
