"""Saved views, severity bands and record validation on small inputs."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

from pyspark.sql import functions as F

from aerolog import jobs
from aerolog.operators.bands import with_band
from aerolog.plans.dashboards import dashboard_filter
from aerolog.plans.diagnostics import validate_raw_records
from aerolog.schemas import RAW
from aerolog.tables import read_table


def test_severity_band_boundaries(spark, sf001):
    bands = read_table(spark, sf001, "severity_bands")
    values = ["0", "50", "50.0001", "100", "400", "400.0001", "-0.0001", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values],
                               "v decimal(12,4)")
    got = [r.band for r in with_band(df, "v", bands, "band").collect()]
    assert got == ["Good", "Good", "Satisfactory", "Satisfactory", "Very Poor", "Severe",
                   "Unknown", "Unknown"]


def test_validation_lists_every_problem(spark):
    t = datetime.datetime(2025, 10, 1, 1, 0, 0)
    # Made-up landed records for the test, some deliberately malformed.
    records = {
        "good": {"country": "C", "state": "S", "city": "X", "station": "A", "pollutant_id": "NO2",
                 "last_update": "01-10-2025 01:00:00", "avg_value": "5", "unit": "u"},
        "array": [1, 2],
        "broken": "{not json",
        "gaps": {"country": None, "last_update": "2025-10-01T01:00:00", "avg_value": "1e3",
                 "pollutant_avg": "5", "extra": 1},
    }
    rows = [(t, "aq-open-feed", r if isinstance(r, str) else json.dumps(r), k, None, None)
            for k, r in records.items()]
    raw = spark.createDataFrame(rows, RAW)
    got = {}
    for r in validate_raw_records(raw).collect():
        got.setdefault(r.record_hash, set()).add(r.problem)
    assert "good" not in got
    assert got["array"] == {"not_object"} and got["broken"] == {"not_object"}
    assert got["gaps"] == {"missing_country", "missing_state", "missing_city", "missing_station",
                           "missing_pollutant_id", "unparsed_time", "unparsed_value",
                           "renamed_values", "unknown_key"}


def test_rows_of_one_value_are_spread_over_many_keys(spark):
    from aerolog.plans.dashboards import SHARES, dashboard_filter
    daily = spark.range(4000).selectExpr(
        "'X' AS city", "'S' AS state", "'C' AS country", "concat('P', id % 40) AS pollutant_id",
        "date_add(date'2025-01-01', cast(id / 40 AS int)) AS day", "cast(1 AS decimal(16,8)) AS avg_value_day",
        "cast(1 AS decimal(12,4)) AS p95_value_day", "1L AS n_obs")
    views = spark.createDataFrame([(1, None, None, None, None, None), (2, None, ["X", "X"], None, None, None)],
                                  "filter_id long, states array<string>, cities array<string>, pollutants array<string>, day_from date, day_to date")
    assert dict(dashboard_filter(daily, views).groupBy("filter_id").count().collect()) == {1: 4000, 2: 4000}
    shares = daily.selectExpr(f"pmod(xxhash64(city, state, pollutant_id, day), {SHARES}) AS share").groupBy("share").count()
    assert shares.count() == SHARES and shares.agg({"count": "max"}).first()[0] < 4000 / SHARES * 2
