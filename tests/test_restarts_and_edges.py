"""Replayed micro-batches, and results at the edges of what the queries promise."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from aerolog.functions.values import exact_mean_of
from aerolog.plans.dashboards import band_readings, dashboard_filter, severity_distribution
from aerolog.plans.diagnostics import exceedance_episodes, reporting_gaps
from aerolog.plans.facts import reading_facts
from aerolog.plans.incremental import DailyStore, FactStore, LatestStore
from aerolog.plans.landing import ingest_counts, insert_if_absent
from aerolog.plans.marts import city_daily, city_latest
from aerolog.plans.robust import iterative_outlier_trim
from aerolog.tables import read_table

DAY = datetime.datetime(2025, 10, 1)
FACT = ("country string, state string, city string, station string, pollutant_id string, observed_at timestamp_ntz, "
        "avg_value decimal(12,4), dq_flag string")


def readings(spark, *items):
    """Made-up PM2.5 readings of one station: (minutes after midnight, value)."""
    return spark.createDataFrame(
        [("C", "S", "X", "A", "PM2.5", DAY + datetime.timedelta(minutes=m), None if v is None else Decimal(v), "ok")
         for m, v in items], FACT)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_marts_catch_up_after_a_stop_between_the_steps(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "raw_observations")
    middle = raw.select(F.percentile_approx(F.unix_seconds("ingested_at"), 0.9)).first()[0]
    old, new = (raw.where(F.unix_seconds("ingested_at") <= middle), raw.where(F.unix_seconds("ingested_at") > middle))
    facts = FactStore(spark, f"{tmp_path}/fact")
    daily, latest = DailyStore(spark, f"{tmp_path}/daily"), LatestStore(spark, f"{tmp_path}/latest")
    touched = facts.merge(old, 0)
    daily.upsert(touched, 0)
    latest.upsert(facts, touched, 0)
    daily.upsert(facts.merge(new, 1), 1)  # the run stops here, and the batch comes again
    touched = facts.merge(new, 1)
    daily.upsert(touched, 1)
    latest.upsert(facts, touched, 1)
    want = reading_facts(raw)
    assert same(facts.read(), want)
    assert same(daily.read(), city_daily(want))
    assert same(latest.read(), city_latest(want))


def test_a_view_outside_the_days_selects_nothing(spark):
    daily = city_daily(readings(spark, (0, "5"), (60, "7")))
    day = datetime.date(2025, 10, 1)
    views = spark.createDataFrame(
        [(1, None, None, None, datetime.date(2026, 1, 1), None), (2, None, None, None, None, datetime.date(2020, 1, 1)),
         (3, None, ["X", "X", None], None, day, day), (4, ["S"], [], None, None, None), (5, ["s"], None, None, None, None),
         (6, ["S"], None, ["PM2.5"], None, None), (7, None, None, None, None, None)],
        "filter_id bigint, states array<string>, cities array<string>, pollutants array<string>, day_from date, day_to date")
    assert sorted(r.filter_id for r in dashboard_filter(daily, views).collect()) == [3, 6, 7]


def test_equal_readings_keep_their_group(spark):
    rows = iterative_outlier_trim(readings(spark, *[(60 * h, "23.4") for h in range(6)])).collect()
    assert [(r.n_kept, r.n_removed, r.n_rounds) for r in rows] == [(6, 0, 0)]


def test_episodes_and_gaps_of_a_station(spark):
    fact = readings(spark, (600, "70"), (630, "80"), (660, "90"), (720, "60"), (780, "61"), (840, None), (900, "99"), (1200, "1"))
    got = {(r.episode_start.hour, r.episode_start.minute): (r.n_hours, int(r.peak)) for r in exceedance_episodes(fact).collect()}
    assert got == {(10, 0): (2, 90), (10, 30): (1, 80), (13, 0): (1, 61), (15, 0): (1, 99)}
    assert [(r.gap_start.hour, r.gap_end.hour, r.gap_hours) for r in reporting_gaps(fact).collect()] == [(15, 20, 5.0)]


def test_bands_count_every_city_and_reading(spark, sf001):
    bands = read_table(spark, sf001, "severity_bands")
    levels = spark.createDataFrame([("a", Decimal(50)), ("b", Decimal(51)), ("c", Decimal(9999)), ("d", None)],
                                   "city string, max_aqi decimal(12,4)")
    got = {r.severity: (r.band_order, r.n_cities, r.share) for r in severity_distribution(levels, bands).collect()}
    assert got == {"Unknown": (0, 1, 0.25), "Good": (1, 1, 0.25), "Satisfactory": (2, 1, 0.25), "Moderate": (3, 0, 0.0),
                   "Poor": (4, 0, 0.0), "Very Poor": (5, 0, 0.0), "Severe": (6, 1, 0.25)}
    counted = band_readings(readings(spark, (0, "1"), (60, "2"), (120, "60"), (180, None)), bands)
    assert {r.band: r.n_readings for r in counted.collect()} == {"Good": 2, "Satisfactory": 1, "Unknown": 1}


def test_means_of_large_groups_round_once(spark):
    mean = exact_mean_of(F.lit(Decimal("0.0150")), F.lit(3_000_001).cast("long"))
    assert spark.range(1).select(mean.alias("m")).first().m == 0


def test_counting_works_without_adaptive_execution(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert ingest_counts(read_table(spark, sf001, "api_pages"), read_table(spark, sf001, "raw_observations")).count() > 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
