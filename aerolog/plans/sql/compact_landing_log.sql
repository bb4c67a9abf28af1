SELECT ingested_at, source, record, record_hash, city, station FROM raw_observations
QUALIFY row_number() OVER (PARTITION BY record ORDER BY ingested_at, record_hash) = 1
     OR row_number() OVER (PARTITION BY record ORDER BY ingested_at DESC, record_hash DESC) = 1
