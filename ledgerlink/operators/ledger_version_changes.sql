WITH v AS (
  SELECT DISTINCT ON (id, response_id) * FROM ledger_txns
), seq AS (
  SELECT *, lag(category_name) OVER (PARTITION BY id ORDER BY fetched_at, response_id) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id) AS k
  FROM v
)
SELECT id, arg_max(account_id, fetched_at) AS account_id, count(DISTINCT response_id) AS versions,
  min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
  min(fetched_at) FILTER (WHERE approved) AS approved_at,
  min(fetched_at) FILTER (WHERE deleted) AS deleted_at,
  CAST(count(*) FILTER (WHERE k > 1 AND category_name IS DISTINCT FROM prev) AS BIGINT) AS category_changes
FROM seq GROUP BY id
