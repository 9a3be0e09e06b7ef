SELECT account_id, order_id,
       CASE WHEN count(*) = 1 THEN any_value(title) ELSE '(' || count(*) || ' items)' END AS memo
FROM item_lines
GROUP BY account_id, order_id
