SELECT record_hash, count(*) AS n_rows,
  count(DISTINCT avg_value) + max(CASE WHEN avg_value IS NULL THEN 1 ELSE 0 END) AS n_values,
  min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM staged GROUP BY record_hash
HAVING count(DISTINCT avg_value) + max(CASE WHEN avg_value IS NULL THEN 1 ELSE 0 END) > 1
