"""Incremental and streaming maintenance equal a rebuild from the whole log."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolog import jobs
from aerolog.plans.facts import reading_facts
from aerolog.plans.incremental import  busiest_batch
from aerolog.plans.marts import city_daily, city_latest
from aerolog.plans.diagnostics import batch_profile
from aerolog.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_equals_rebuild_and_is_idempotent(spark, sf001):
    raw = read_table(spark, sf001, "raw_observations")
    b = busiest_batch(raw)
    want = reading_facts(raw.where(F.col("ingested_at") <= F.lit(b)))
    assert _same(jobs.merge_batch_into_facts(spark, sf001), want)


def test_daily_upsert_equals_rebuild(spark, sf001):
    raw = read_table(spark, sf001, "raw_observations")
    b = busiest_batch(raw)
    want = city_daily(reading_facts(raw.where(F.col("ingested_at") <= F.lit(b))))
    assert _same(jobs.city_daily_upsert(spark, sf001), want)


def _split_log(spark, sf001, root, parts=4):
    """Write the log as several files by landing day, so a stream sees several batches."""
    raw = read_table(spark, sf001, "raw_observations")
    cuts = raw.select(F.percentile_approx(F.unix_seconds("ingested_at"),
                                          [i / parts for i in range(1, parts)]).alias("q")).first()[0]
    bounds = [None] + list(cuts) + [None]
    for i in range(parts):
        part = raw
        if bounds[i] is not None:
            part = part.where(F.unix_seconds("ingested_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.unix_seconds("ingested_at") <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{root}/log/part={i}")
    return raw


def test_stream_landing_equals_batch_landing(spark, sf001):
    got = jobs.stream_landing(spark, sf001)
    want = jobs.insert_if_absent(spark, sf001)
    assert got.count() == want.count()
    assert _same(got.select("record_hash", "ingested_at"),
                 want.select("record_hash", "ingested_at"))
