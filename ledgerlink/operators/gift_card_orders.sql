SELECT o.account_id, o.file_id, o.line_no, o.order_id, o.order_date, p.payment_method, o.total_charged
FROM order_rows o
JOIN (SELECT DISTINCT file_id, line_no, payment_method FROM report_orders) p USING (file_id, line_no)
WHERE lower(trim(p.payment_method)) IN ('gift card', 'points')
