"""Corrections of the log against plain Python versions over the stored tables, and hand-worked rows."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolog.functions.values import loose_timestamp
from aerolog.plans.facts import reading_facts
from aerolog.plans.marts import city_daily, city_latest
from aerolog.plans.staging import staged_readings
from aerolog.schemas import FACT_COLUMNS, READING_KEY
from aerolog.tables import read_table

NAMES = ("country", "state", "city", "station", "pollutant_id")
KEY = [FACT_COLUMNS.index(k) for k in READING_KEY]


@pytest.fixture(params=["sf0.01", "odd"])
def raw(request, spark, data_root):
    return read_table(spark, f"{data_root}/{request.param}", "raw_observations")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def by_key(df):
    return {tuple(r[i] for i in KEY): tuple(r) for r in df.select(*FACT_COLUMNS).collect()}


def test_times_written_in_other_forms(spark):
    at = datetime.datetime
    texts = {
        "2025-11-03T04:05:06": at(2025, 11, 3, 4, 5, 6), "2025-1-3 4:5": at(2025, 1, 3, 4, 5), "3-1-2025T4:5:6": at(2025, 1, 3, 4, 5, 6),
        "03-11-2025 04:05:59.999": at(2025, 11, 3, 4, 5, 59), "2025-11-03 23:59": at(2025, 11, 3, 23, 59),
        "29-02-2024 0:0:0": at(2024, 2, 29), "29-02-2025 00:00:00": None, "31-02-2025 04:05": None, "2025-11-03 24:00:00": None,
        "2025-11-03 04:60": None, "2025-11-03": None, "": None, None: None, "2025-11-03  04:05": None, "2025-11-03t04:05": None,
        "2025-11-03 04:05.5": None, "2025-11-03 04:05:06.": None, "2025-11-03 04:05:06Z": None, "2025-11-03 04:05\n": None,
        "25-11-03 04:05": None, "2025-11-03 ٤:05": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", loose_timestamp(F.col("t")))
    assert {r[0]: r[1] for r in got.collect()} == texts


def _plain(name):
    return None if name is None else name.strip().lower()
