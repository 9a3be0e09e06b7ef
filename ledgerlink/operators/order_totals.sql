SELECT account_id, order_id,
  CASE WHEN count(*) = count(total_charged) THEN sum(total_charged) END::BIGINT AS total_charged,
  CASE WHEN count(*) = count(total_promotions) THEN sum(total_promotions) END::BIGINT AS total_promotions,
  CASE WHEN count(*) = count(shipping_charge) THEN sum(shipping_charge) END::BIGINT AS shipping_charge,
  count(*) AS charge_rows
FROM order_rows GROUP BY account_id, order_id
