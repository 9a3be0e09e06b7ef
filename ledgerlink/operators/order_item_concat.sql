SELECT account_id, order_id, order_date, n AS item_count,
       array_to_string(list_transform(lines, lambda x: coalesce(x.amount_text, '')), '; ') AS item_totals,
       array_to_string(list_transform(lines, lambda x: coalesce(substr(x.title, 1, 35) || '...', '')), '; ') AS items
FROM item_memo_lines
