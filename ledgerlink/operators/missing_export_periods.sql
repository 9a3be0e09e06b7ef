WITH periods AS (
  SELECT account_id, report_kind,
         TRY_CAST(try_strptime(file_name[1:11], '%d-%b-%Y') AS DATE) AS first_day,
         TRY_CAST(try_strptime(file_name[16:26], '%d-%b-%Y') AS DATE) AS last_day
  FROM report_files
  WHERE regexp_full_match(file_name, '[0-9]{2}-[A-Z][a-z]{2}-[0-9]{4}_to_[0-9]{2}-[A-Z][a-z]{2}-[0-9]{4}( \([0-9]+\))?\.csv')
), charges AS (
  SELECT l.id, l.account_id, k.report_kind, l.date
  FROM ledger_now l CROSS JOIN (VALUES ('items'), ('orders')) k(report_kind)
  WHERE contains(l.account_name, 'AMZ') AND l.approved = false
), gaps AS (
  SELECT c.id, c.account_id, c.report_kind, c.date,
         max(CASE WHEN p.last_day < c.date THEN p.last_day END) + 1 AS gap_start,
         min(CASE WHEN p.first_day > c.date THEN p.first_day END) - 1 AS gap_end
  FROM charges c LEFT JOIN periods p
    ON p.account_id = c.account_id AND p.report_kind = c.report_kind AND p.first_day <= p.last_day
  GROUP BY ALL
  HAVING NOT coalesce(bool_or(c.date BETWEEN p.first_day AND p.last_day), false)
)
SELECT account_id, report_kind, gap_start, gap_end, count(*) AS charges,
       min(date) AS first_charge, max(date) AS last_charge
FROM gaps GROUP BY ALL
