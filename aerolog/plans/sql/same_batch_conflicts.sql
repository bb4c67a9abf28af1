SELECT station, city, state, pollutant_id, observed_at, ingested_at, count(*) AS n_versions,
  count(DISTINCT avg_value) + max(CASE WHEN avg_value IS NULL THEN 1 ELSE 0 END) AS n_values,
  max(record_hash) AS kept_hash
FROM staged WHERE observed_at IS NOT NULL
GROUP BY station, city, state, pollutant_id, observed_at, ingested_at HAVING count(*) >= 2
