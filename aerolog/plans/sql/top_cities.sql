SELECT CAST(row_number() OVER (ORDER BY avg_aqi DESC, state ASC NULLS FIRST, city ASC NULLS FIRST) AS INTEGER) AS rank,
  state, city, avg_aqi
FROM (SELECT state, city, {mean(avg_value)} AS avg_aqi FROM latest GROUP BY state, city)
ORDER BY rank LIMIT 10
