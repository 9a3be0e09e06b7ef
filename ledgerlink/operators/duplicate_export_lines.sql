SELECT file_id, order_id, order_date, title, item_total, count(*) AS copies, list(line_no ORDER BY line_no) AS line_nos
FROM report_items GROUP BY file_id, order_id, order_date, title, item_total HAVING count(*) >= 2
