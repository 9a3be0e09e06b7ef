SELECT account_id, order_date, order_id,
       list_transform(lines, lambda x: x.title) AS titles,
       list_transform(lines, lambda x: x.amount) AS amounts,
       n AS item_count, CAST(total AS BIGINT) AS order_total
FROM item_memo_lines
