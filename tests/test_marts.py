"""Daily statistics on small hand-built facts."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from aerolog.plans.marts import city_daily, city_latest
from aerolog.schemas import FACT_COLUMNS

FACT_SCHEMA = ("station string, city string, state string, country string, pollutant_id string, "
               "latitude decimal(10,6), longitude decimal(10,6), observed_at timestamp_ntz, "
               "avg_value decimal(12,4), min_value decimal(12,4), max_value decimal(12,4), "
               "ingested_at timestamp, dq_flag string")


def _fact(spark, values, country="X", city="C"):
    t = datetime.datetime(2025, 10, 1)
    rows = [(f"S{i}", city, "ST", c, "PM10", None, None, t + datetime.timedelta(minutes=i),
             Decimal(v), None, None, t, "ok") for i, (v, c) in enumerate(values)]
    return spark.createDataFrame(rows, FACT_SCHEMA).select(*FACT_COLUMNS)


@pytest.mark.parametrize("n,want", [(1, 1), (19, 19), (20, 19), (21, 20), (100, 95)])
def test_nearest_rank_p95(spark, n, want):
    daily = city_daily(_fact(spark, [(str(v), "X") for v in range(n, 0, -1)])).first()
    assert daily.p95_value_day == Decimal(want)
    assert daily.n_obs == n


def test_p95_rank_spans_countries(spark):
    daily = city_daily(_fact(spark, [("10", "X"), ("20", "X"), ("30", "Y")]))
    got = {r.country: (r.p95_value_day, r.n_obs, r.avg_value_day) for r in daily.collect()}
    assert got == {"X": (None, 2, Decimal("15.00000000")), "Y": (Decimal("30.0000"), 1,
                                                                  Decimal("30.00000000"))}


def test_repeated_values_and_negative_readings(spark):
    daily = city_daily(_fact(spark, [("5", "X")] * 30 + [("-1", "X"), ("7", None)])).collect()
    got = {r.country: (r.p95_value_day, r.n_obs) for r in daily}
    # Rank ceil(0.95 * 32) = 31 falls on a value 5 of country X.
    assert got == {"X": (Decimal("5.0000"), 31), None: (None, 1)}


def test_latest_prefers_smallest_station_on_ties(spark):
    t = datetime.datetime(2025, 10, 1, 5)
    rows = [("B", "C", "ST", "X", "NO2", None, None, t, Decimal("2"), None, None, t, "ok"),
            ("A", "C", "ST", "X", "NO2", None, None, t, Decimal("1"), None, None, t, "ok"),
            (None, "C", "ST", "X", "NO2", None, None, t, Decimal("3"), None, None, t, "ok"),
            ("A", "C", "ST", "X", "NO2", None, None, t + datetime.timedelta(hours=1), None,
             None, None, t, "missing")]
    latest = city_latest(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert [(r.avg_value, r.observed_at) for r in latest] == [(Decimal("1.0000"), t)]
