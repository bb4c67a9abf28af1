SELECT state, city,
  max(CASE WHEN pollutant_id = 'PM2.5' THEN avg_value END) AS pm2_5,
  max(CASE WHEN pollutant_id = 'PM10' THEN avg_value END) AS pm10,
  max(CASE WHEN pollutant_id = 'NO2' THEN avg_value END) AS no2,
  max(CASE WHEN pollutant_id = 'SO2' THEN avg_value END) AS so2,
  max(CASE WHEN pollutant_id = 'CO' THEN avg_value END) AS co,
  max(CASE WHEN pollutant_id = 'OZONE' THEN avg_value END) AS ozone,
  max(CASE WHEN pollutant_id = 'NH3' THEN avg_value END) AS nh3
FROM latest GROUP BY state, city
