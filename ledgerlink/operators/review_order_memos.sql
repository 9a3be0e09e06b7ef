SELECT account_id, order_date, order_id,
  CAST(CAST(total AS DECIMAL(20,0)) / -1000 AS DECIMAL(18,2)) AS order_total,
  '(' || n || ') ' || array_to_string(
     list_concat(
       list_transform(lines, lambda x: coalesce(
           CASE WHEN x.amount > 0 THEN '-' ELSE '' END ||
           CAST(abs(x.amount) // 1000 AS VARCHAR) || '.' ||
           coalesce(nullif(rtrim(lpad(CAST(abs(x.amount) % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0'), '')),
       list_transform(lines, lambda x: substr(coalesce(x.title, ''), 1, 50) || '...')),
     '; ') AS memo
FROM item_memo_lines
