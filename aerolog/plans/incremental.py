"""Keeping the fact and marts current batch by batch, without full rebuilds.

Each store keeps what a batch changed in a folder of its own. The facts keep the
versions that a batch landed; the newest landing wins when they are read, then
the greatest fingerprint. The daily statistics keep counts of values, which a
correction moves from one value to another, so percentiles follow without
reading a day's facts again. The latest readings keep the winner of each group
that a batch touched.

A batch that comes again after a stop takes the same number, sees the stores as
they were before it and replaces only what it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.operators.batches import Batches
from aerolog.operators.joins import join_on_keys
from aerolog.operators.ranking import latest_per_key
from aerolog.plans.facts import dq_flag, version_order
from aerolog.plans.marts import DAILY_RANK_KEY, daily_from_counts, value_counts
from aerolog.plans.staging import staged_readings
from aerolog.schemas import FACT_COLUMNS, LATEST_COLUMNS, READING_KEY

VERSION_COLUMNS = FACT_COLUMNS + ("record_hash",)
LATEST_GROUP = ("city", "state", "pollutant_id")

_VALUES = "avg_value decimal(12,4), min_value decimal(12,4), max_value decimal(12,4)"
VERSIONS = ("station string, city string, state string, country string, pollutant_id string, latitude decimal(10,6), "
            f"longitude decimal(10,6), observed_at timestamp_ntz, {_VALUES}, ingested_at timestamp, dq_flag string, record_hash string")
COUNTS = "city string, state string, pollutant_id string, day date, country string, avg_value decimal(12,4), _c bigint"
WINNERS = f"city string, state string, country string, pollutant_id string, observed_at timestamp_ntz, {_VALUES}, station string"


def batch_versions(staged: DataFrame) -> DataFrame:
    """The winning version per reading key within a batch of staged rows."""
    kept = latest_per_key(staged.where(F.col("observed_at").isNotNull()), READING_KEY, version_order())
    return kept.withColumn("dq_flag", dq_flag(F.col("avg_value"))).select(*VERSION_COLUMNS)


class FactStore:
    """The reading fact, maintained by adding the versions of each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = Batches(spark, path, VERSIONS)

    def read(self, before: int | None = None) -> DataFrame:
        """The fact table, or what it was before a batch."""
        return self._newest(self.versions.read(before)).select(*FACT_COLUMNS)

    def read_groups(self, groups: DataFrame, batch: int) -> DataFrame:
        """The facts of some cities and pollutants after a batch."""
        return self._newest(join_on_keys(self.versions.read(batch + 1), groups, LATEST_GROUP, "left_semi")).select(*FACT_COLUMNS)

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, READING_KEY, version_order())

    def merge(self, raw_batch: DataFrame, batch: int | None = None) -> DataFrame:
        """Add new raw rows; returns the facts they mention, with what was read there before.

        ``was_value`` and ``was_country`` are null where there was no value.
        Only versions of the span of time that the batch covers are compared.
        """
        return self.merge_staged(staged_readings(raw_batch), batch)

    def merge_staged(self, staged: DataFrame, batch: int | None = None) -> DataFrame:
        """The same for rows that are typed already."""
        batch = self.versions.next() if batch is None else batch
        self.versions.write(batch_versions(staged), batch)
        added = self.versions.read(batch + 1).where(F.col("batch") == batch)
        first, last = added.agg(F.min("observed_at"), F.max("observed_at")).first()
        span = F.col("observed_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
        earlier = self._newest(join_on_keys(self.versions.read(batch).where(span), added.select(*READING_KEY), READING_KEY, "left_semi"))
        was = earlier.select(*READING_KEY, F.col("avg_value").alias("was_value"), F.col("country").alias("was_country"))
        now = self._newest(earlier.unionByName(added)).select(*FACT_COLUMNS)
        return join_on_keys(now, was, READING_KEY, "left").checkpoint()


class DailyStore:
    """The daily city statistics, as counts of values that are added and taken away."""

    def __init__(self, spark: SparkSession, path: str):
        self.counts = Batches(spark, path, COUNTS)

    def read(self) -> DataFrame:
        held = self.counts.read().groupBy(*DAILY_RANK_KEY, "country", "avg_value").agg(F.sum("_c").alias("_c"))
        return daily_from_counts(held.where(F.col("_c") > 0))

    def upsert(self, touched: DataFrame, batch: int | None = None) -> DataFrame:
        """Count what a merge returned; returns the daily table."""
        batch = self.counts.next() if batch is None else batch
        was = touched.select(*READING_KEY, F.col("was_value").alias("avg_value"), F.col("was_country").alias("country"))
        taken = value_counts(was).withColumn("_c", -F.col("_c"))
        moved = value_counts(touched).unionByName(taken).groupBy(*DAILY_RANK_KEY, "country", "avg_value").agg(F.sum("_c").alias("_c"))
        self.counts.write(moved.where(F.col("_c") != 0), batch)
        return self.read()


class LatestStore:
    """The latest reading per city and pollutant, updated from touched facts.

    A correction leaves a reading's place in time, so the winner of a group only
    gives way to a newer reading, unless its value turns missing: then the
    group's facts are read again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.winners = Batches(spark, path, WINNERS)

    def with_station(self, before: int | None = None) -> DataFrame:
        """The winners with their stations. A group without a value has a row without one, which is left out."""
        newest = latest_per_key(self.winners.read(before), LATEST_GROUP, (F.col("batch").desc(),))
        return newest.where(F.col("avg_value").isNotNull()).drop("batch")

    def read(self) -> DataFrame:
        return self.with_station().select(*LATEST_COLUMNS)

    @staticmethod
    def _first(fact: DataFrame) -> DataFrame:
        """The newest reading of each group, missing ones last, ties to the smallest station."""
        return latest_per_key(fact, LATEST_GROUP, (F.col("avg_value").isNull(), F.col("observed_at").desc(),
                                                   F.col("station").asc_nulls_last())).select(*LATEST_COLUMNS, "station")

    def upsert(self, facts: FactStore, touched: DataFrame, batch: int | None = None) -> DataFrame:
        """Update the groups that a merge touched; returns the latest table."""
        batch = self.winners.next() if batch is None else batch
        before = self.with_station(batch)
        missing = touched.where(F.col("avg_value").isNull())
        lost = join_on_keys(before, missing, READING_KEY, "left_semi").select(*LATEST_GROUP)
        standing = join_on_keys(join_on_keys(before, touched, LATEST_GROUP, "left_semi"), touched, READING_KEY, "left_anti")
        moved = join_on_keys(standing.unionByName(touched.select(*before.columns)), lost, LATEST_GROUP, "left_anti")
        again = facts.read_groups(lost, batch).select(*before.columns)
        self.winners.write(self._first(moved.unionByName(again)), batch)
        return self.read()


def split_at_batch(raw: DataFrame, batch_time) -> tuple[DataFrame, DataFrame]:
    """Rows landed before a batch time, and the rows of that batch."""
    ts = F.lit(batch_time).cast("timestamp")
    return raw.where(F.col("ingested_at") < ts), raw.where(F.col("ingested_at") == ts)


def busiest_batch(raw: DataFrame):
    """The batch time with the most rows (the latest among equals)."""
    return (raw.groupBy("ingested_at").count()
            .orderBy(F.desc("count"), F.desc("ingested_at")).first()[0])
