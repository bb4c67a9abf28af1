SELECT state, city, max(avg_value) AS max_aqi FROM latest GROUP BY state, city
