SELECT account_id, order_id, order_date,
  CASE WHEN n = 1 THEN substr(coalesce(lines[1].title, ''), 1, 35) || '...'
       ELSE '(' || n || '): [' ||
         array_to_string(list_transform(lines, lambda x: coalesce(x.amount_text, '')), '; ') || ']; [' ||
         array_to_string(list_transform(lines, lambda x: substr(coalesce(x.title, ''), 1, 35) || '...'), '; ') ||
         ']' END AS memo
FROM item_memo_lines
