-- Dollars spent printed like a float: integer part, then the fraction with
-- trailing zeros removed but at least one digit.
SELECT account_id, order_date, order_id,
  CASE WHEN n = 1 THEN substr(coalesce(lines[1].title, ''), 1, 35) || '...'
       ELSE '(' || n || '): [' ||
         array_to_string(list_transform(lines, lambda x: coalesce(CAST(x.amount AS VARCHAR), '')), ', ') ||
         '] -- [' ||
         array_to_string(list_transform(lines, lambda x: '''' || substr(coalesce(x.title, ''), 1, 35) || '...'''), ', ') ||
         ']' END AS memo_milli,
  CASE WHEN n = 1 THEN substr(coalesce(lines[1].title, ''), 1, 35) || '...'
       ELSE '(' || n || '): [' ||
         array_to_string(list_transform(lines, lambda x: coalesce(
           CASE WHEN x.amount > 0 THEN '-' ELSE '' END ||
           CAST(abs(x.amount) // 1000 AS VARCHAR) || '.' ||
           coalesce(nullif(rtrim(lpad(CAST(abs(x.amount) % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0'), '')), ', ') ||
         '] -- [' ||
         array_to_string(list_transform(lines, lambda x: '''' || substr(coalesce(x.title, ''), 1, 35) || '...'''), ', ') ||
         ']' END AS memo_dollars
FROM item_memo_lines
