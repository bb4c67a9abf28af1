SELECT a.state, a.city, a.pollutant_id AS pollutant_a, b.pollutant_id AS pollutant_b, count(*) AS n_pairs,
       CASE WHEN min(a.avg_value) < max(a.avg_value) AND min(b.avg_value) < max(b.avg_value)
            THEN round(corr(CAST(a.avg_value AS DOUBLE), CAST(b.avg_value AS DOUBLE)), 8) END AS correlation
FROM fact a JOIN fact b
  ON a.observed_at = b.observed_at AND a.pollutant_id < b.pollutant_id AND a.station IS NOT DISTINCT FROM b.station
 AND a.city IS NOT DISTINCT FROM b.city AND a.state IS NOT DISTINCT FROM b.state
WHERE a.avg_value IS NOT NULL AND b.avg_value IS NOT NULL
GROUP BY a.state, a.city, a.pollutant_id, b.pollutant_id
