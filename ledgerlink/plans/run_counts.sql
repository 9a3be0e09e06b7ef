WITH accounts AS (
  SELECT account_id FROM report_files UNION SELECT account_id FROM report_items
  UNION SELECT account_id FROM report_orders UNION SELECT account_id FROM ledger_txns
), i AS (SELECT account_id, count(*) AS n FROM item_lines GROUP BY ALL),
o AS (SELECT account_id, count(*) AS n FROM order_rows GROUP BY ALL),
per_id AS (SELECT account_id, id, count(*) AS rows, max(order_id) AS oid FROM charge_annotations GROUP BY ALL),
c AS (SELECT account_id, count(*) AS considered,
        count(*) FILTER (WHERE rows = 1 AND oid IS NOT NULL) AS updated FROM per_id GROUP BY ALL)
SELECT a.account_id, coalesce(i.n, 0)::BIGINT AS items_loaded, coalesce(o.n, 0)::BIGINT AS orders_loaded,
  coalesce(c.considered, 0)::BIGINT AS charges_considered, coalesce(c.updated, 0)::BIGINT AS charges_updated,
  coalesce(c.updated, 0) = 0 AS nothing_to_do
FROM accounts a LEFT JOIN i USING (account_id) LEFT JOIN o USING (account_id) LEFT JOIN c USING (account_id)
