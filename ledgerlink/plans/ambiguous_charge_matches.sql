SELECT id, account_id, amount, count(*) AS candidate_count, list(order_id ORDER BY order_id) AS order_ids
FROM charge_annotations GROUP BY id, account_id, amount HAVING count(*) >= 2
