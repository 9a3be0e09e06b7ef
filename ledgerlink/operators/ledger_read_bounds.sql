SELECT account_id, min(order_date) AS earliest, CAST(min(order_date) - INTERVAL 7 DAY AS DATE) AS bound_7,
       CAST(min(order_date) - INTERVAL 10 DAY AS DATE) AS bound_10
FROM item_lines GROUP BY account_id
