WITH c AS (SELECT account_id, id, date, max(candidate_count) AS cc FROM charge_annotations GROUP BY ALL)
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS charges,
  count(*) FILTER (WHERE cc = 1) AS matched, count(*) FILTER (WHERE cc > 1) AS ambiguous,
  count(*) FILTER (WHERE cc = 0) AS unmatched,
  count(*) FILTER (WHERE cc = 1) / count(*) AS matched_share
FROM c GROUP BY ALL
