SELECT station, city, state, pollutant_id, observed_at, 'min_above_avg' AS violation, min_value, avg_value, max_value
FROM fact WHERE avg_value IS NOT NULL AND min_value IS NOT NULL AND max_value IS NOT NULL AND min_value > avg_value
UNION ALL
SELECT station, city, state, pollutant_id, observed_at, 'avg_above_max', min_value, avg_value, max_value
FROM fact WHERE avg_value IS NOT NULL AND min_value IS NOT NULL AND max_value IS NOT NULL AND avg_value > max_value
