WITH cards AS (
  SELECT * FROM ledger_now WHERE contains(account_name, 'AMZ')
), open_ones AS (
  SELECT * FROM cards c WHERE approved = false AND NOT EXISTS (
    SELECT 1 FROM order_rows o WHERE o.account_id = c.account_id AND o.total_charged = c.amount
      AND o.order_date BETWEEN c.date - 5 AND c.date + 5)
), unpaid AS (
  SELECT * FROM order_rows o WHERE total_charged IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cards c WHERE o.account_id = c.account_id AND o.total_charged = c.amount
      AND c.date BETWEEN o.order_date - 5 AND o.order_date + 5)
)
SELECT c.id, c.account_id, c.date, c.amount, o.file_id, o.line_no, o.order_id, o.order_date, o.total_charged,
       c.amount - o.total_charged AS difference, count(*) OVER (PARTITION BY c.id) AS candidate_count
FROM open_ones c JOIN unpaid o ON o.account_id = c.account_id
  AND abs(c.amount - o.total_charged) <= 1000 AND o.order_date BETWEEN c.date - 5 AND c.date + 5
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY abs(c.amount - o.total_charged),
  abs(c.date - o.order_date), o.file_id, o.line_no) = 1
