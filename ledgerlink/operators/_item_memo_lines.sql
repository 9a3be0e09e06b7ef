-- Per (account, order date, order): lines in line order, count and strict total.
SELECT account_id, order_date, order_id,
       list({'title': title, 'amount': item_total, 'amount_text': item_total_text} ORDER BY line_no) AS lines,
       count(*) AS n,
       CASE WHEN count(*) = count(item_total) THEN sum(item_total) END AS total
FROM item_lines
GROUP BY account_id, order_date, order_id
