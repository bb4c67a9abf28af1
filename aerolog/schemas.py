"""Explicit schemas of every relation; nothing is inferred."""

from pyspark.sql import types as T

VALUE = T.DecimalType(12, 4)
COORD = T.DecimalType(10, 6)
MEAN = T.DecimalType(16, 8)

# Top-level record keys that staging reads, in staging order.
RECORD_FIELDS = (
    "country", "state", "city", "station", "pollutant_id", "last_update",
    "latitude", "longitude", "avg_value", "min_value", "max_value",
)

# Keys some feed days use instead of the value keys; never staged.
RENAMED_VALUE_KEYS = ("pollutant_avg", "pollutant_min", "pollutant_max")

# Keys the feed sometimes adds that are known and harmless.
OPTIONAL_KEYS = ("unit", "remarks")

# Pollutant ids the feed documents.
DOCUMENTED_POLLUTANTS = ("PM2.5", "PM10", "NO2", "SO2", "CO", "OZONE", "NH3")

# Values accepted for the fact's quality flag.
DQ_FLAGS = ("ok", "missing", "invalid_negative")

RAW = T.StructType([
    T.StructField("ingested_at", T.TimestampType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("record", T.StringType(), False),
    T.StructField("record_hash", T.StringType(), False),
    T.StructField("city", T.StringType(), True),
    T.StructField("station", T.StringType(), True),
])

API_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("request_offset", T.LongType()),
    T.StructField("request_limit", T.IntegerType()),
    T.StructField("filters", T.StructType([
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("pollutant_id", T.StringType()),
    ])),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SEVERITY_BANDS = T.StructType([
    T.StructField("band", T.StringType()),
    T.StructField("band_order", T.IntegerType()),
    T.StructField("lower_bound", VALUE),
    T.StructField("upper_bound", VALUE),
])

DASHBOARD_FILTERS = T.StructType([
    T.StructField("filter_id", T.LongType()),
    T.StructField("view_name", T.StringType()),
    T.StructField("states", T.ArrayType(T.StringType())),
    T.StructField("cities", T.ArrayType(T.StringType())),
    T.StructField("pollutants", T.ArrayType(T.StringType())),
    T.StructField("day_from", T.DateType()),
    T.StructField("day_to", T.DateType()),
])

STAGED_COLUMNS = (
    "ingested_at", "record_hash", "country", "state", "city", "station", "pollutant_id",
    "latitude", "longitude", "observed_at", "avg_value", "min_value", "max_value",
)

FACT_COLUMNS = (
    "station", "city", "state", "country", "pollutant_id", "latitude", "longitude",
    "observed_at", "avg_value", "min_value", "max_value", "ingested_at", "dq_flag",
)

# A reading is identified by these columns; country is deliberately not part of it.
READING_KEY = ("station", "city", "state", "pollutant_id", "observed_at")

DAILY_COLUMNS = (
    "city", "state", "country", "pollutant_id", "day",
    "avg_value_day", "p95_value_day", "n_obs",
)

LATEST_COLUMNS = (
    "city", "state", "country", "pollutant_id", "observed_at",
    "avg_value", "min_value", "max_value",
)

TABLE_SCHEMAS = {
    "raw_observations": RAW,
    "api_pages": API_PAGES,
    "severity_bands": SEVERITY_BANDS,
    "dashboard_filters": DASHBOARD_FILTERS,
}
