-- The latest-reading mart after every batch, computed in full, then cut into runs of equal rows.
WITH version AS (
    SELECT *, lead(ingested_at) OVER (PARTITION BY station, city, state, pollutant_id, observed_at
                                      ORDER BY ingested_at, record_hash) AS replaced_at
    FROM staged WHERE observed_at IS NOT NULL
), batch AS (
    SELECT landed, row_number() OVER (ORDER BY landed) AS n, lead(landed) OVER (ORDER BY landed) AS next_landed
    FROM (SELECT DISTINCT ingested_at AS landed FROM staged)
), mart AS (
    SELECT n, landed, next_landed, city, state, pollutant_id,
           struct_pack(country := country, observed_at := observed_at, a := avg_value, b := min_value, c := max_value) AS content
    FROM batch JOIN version ON ingested_at <= landed AND (replaced_at IS NULL OR landed < replaced_at)
    WHERE avg_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n, city, state, pollutant_id
                               ORDER BY observed_at DESC, station ASC NULLS LAST) = 1
), marked AS (
    SELECT *, CASE WHEN lag(n) OVER g = n - 1 AND lag(content) OVER g IS NOT DISTINCT FROM content THEN 0 ELSE 1 END AS is_new
    FROM mart WINDOW g AS (PARTITION BY city, state, pollutant_id ORDER BY n)
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY city, state, pollutant_id ORDER BY n) AS run FROM marked
)
SELECT city, state, content.country AS country, pollutant_id, content.observed_at AS observed_at, content.a AS avg_value,
       content.b AS min_value, content.c AS max_value, min(landed) AS valid_from,
       CASE WHEN bool_or(next_landed IS NULL) THEN NULL ELSE max(next_landed) END AS valid_to
FROM numbered GROUP BY city, state, pollutant_id, run, content
