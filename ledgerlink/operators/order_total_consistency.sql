WITH i AS (
  SELECT account_id, order_id, CASE WHEN count(*) = count(item_total) THEN sum(item_total) END AS items
  FROM item_lines GROUP BY ALL
), o AS (
  SELECT account_id, order_id,
    CASE WHEN count(*) = count(shipping_charge) THEN sum(shipping_charge) END AS shipping,
    CASE WHEN count(*) = count(total_promotions) THEN sum(total_promotions) END AS promotions,
    CASE WHEN count(*) = count(total_charged) THEN sum(total_charged) END AS charged
  FROM order_rows GROUP BY ALL
)
SELECT account_id, order_id, items::BIGINT AS items, shipping::BIGINT AS shipping,
  promotions::BIGINT AS promotions, charged::BIGINT AS charged,
  (items + shipping - promotions)::BIGINT AS expected,
  (charged - (items + shipping - promotions))::BIGINT AS difference
FROM i JOIN o USING (account_id, order_id)
WHERE (items + shipping - promotions) IS NULL OR charged IS NULL OR charged <> items + shipping - promotions
