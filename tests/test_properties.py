"""Laws that hold on the real tables, and odd inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerolog import jobs
from aerolog.plans.facts import reading_facts
from aerolog.plans.marts import city_daily
from aerolog.tables import read_table


def test_fact_has_one_row_per_reading_key(spark, sf001):
    fact = jobs._fact(spark, sf001)
    keys = fact.groupBy("station", "city", "state", "pollutant_id", "observed_at").count()
    assert keys.where("count > 1").count() == 0
    assert fact.where(F.col("observed_at").isNull()).count() == 0


def test_daily_counts_add_up_to_valued_facts(spark, sf001):
    fact = jobs._fact(spark, sf001)
    daily = city_daily(fact)
    total = daily.agg(F.sum("n_obs")).first()[0]
    assert total == fact.where(F.col("avg_value").isNotNull()).count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "raw_observations")
    a = city_daily(reading_facts(raw.repartition(3)))
    b = city_daily(reading_facts(raw.repartition(11, "record_hash")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replaying_landed_rows_adds_no_fact_rows(spark, sf001):
    raw = read_table(spark, sf001, "raw_observations")
    once = reading_facts(raw)
    twice = reading_facts(raw.unionByName(raw))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_quarantine_and_timed_rows_cover_the_log(spark, sf001):
    raw = read_table(spark, sf001, "raw_observations")
    quarantined = jobs.quarantine_unparsed_records(spark, sf001).count()
    timed = jobs.staged_readings(spark, sf001).where(F.col("observed_at").isNotNull()).count()
    assert quarantined + timed == raw.count()


def test_stored_fingerprints_verify(spark, sf001):
    assert jobs.verify_record_hashes(spark, sf001).count() == 0


def test_profile_counts_sum_to_log_size(spark, sf001):
    n = read_table(spark, sf001, "raw_observations").count()
    for r in jobs.staging_parse_profile(spark, sf001).collect():
        assert r.n_no_text + r.n_rejected + r.n_parsed == n


@pytest.mark.parametrize("name", [
    "reading_facts", "city_daily_plan", "city_latest", "quality_report", "dashboard_filter",
    "severity_distribution", "validate_raw_records", "batch_profile", "ingest_counts",
    "insert_if_absent", "station_completeness", "exceedance_episodes", "city_name_variants",
    "daily_change", "city_rolling_mean", "reading_anomaly_scores"])
def test_queries_run_on_odd_tables(spark, odd, name):
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert getattr(jobs, name)(spark, odd).count() >= 0
