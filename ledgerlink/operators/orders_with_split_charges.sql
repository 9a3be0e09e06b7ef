SELECT account_id, order_id, count(*) AS charge_count,
  list(total_charged ORDER BY total_charged ASC NULLS FIRST) AS amounts,
  CASE WHEN count(*) = count(total_charged) THEN sum(total_charged) END::BIGINT AS order_total
FROM order_rows GROUP BY account_id, order_id HAVING count(*) >= 2
