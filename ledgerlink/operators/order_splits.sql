WITH t AS (
  SELECT account_id, order_id,
    CASE WHEN count(*) = count(shipping_charge) THEN sum(shipping_charge) END AS s,
    CASE WHEN count(*) = count(total_promotions) THEN sum(total_promotions) END AS p
  FROM order_rows GROUP BY account_id, order_id
), lines AS (
  SELECT account_id, order_id, 0 AS part, line_no, title, item_total FROM item_lines i
  WHERE EXISTS (SELECT 1 FROM order_rows o WHERE o.account_id = i.account_id AND o.order_id = i.order_id)
  UNION ALL
  SELECT account_id, order_id, 1, 0, 'Fees Promotions Coupons', CAST(s - p AS BIGINT) FROM t
  WHERE (s < 0 OR p < 0) AND s - p IS NOT NULL AND s - p <> 0
)
SELECT account_id, order_id,
  CASE WHEN count(*) = count(item_total) THEN sum(item_total) END::BIGINT AS item_total,
  count(*) AS item_count,
  CASE WHEN count(*) = 1 THEN any_value(title) ELSE '(' || count(*) || ' items)' END AS memo,
  CASE WHEN count(*) = 1 THEN []::STRUCT(amount BIGINT, memo VARCHAR)[]
       ELSE list({'amount': item_total, 'memo': title} ORDER BY part, line_no) END AS subtransactions
FROM lines GROUP BY account_id, order_id
