"""Marts built from the fact: daily city statistics, latest readings, pollutants."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions.values import exact_mean_of
from aerolog.operators.ranking import latest_per_key
from aerolog.schemas import DAILY_COLUMNS, LATEST_COLUMNS

DAILY_RANK_KEY = ("city", "state", "pollutant_id", "day")
DAILY_GROUP_KEY = ("city", "state", "country", "pollutant_id", "day")


def valued_facts(fact: DataFrame) -> DataFrame:
    """Fact rows that carry a value and a time."""
    return fact.where(F.col("avg_value").isNotNull() & F.col("observed_at").isNotNull())


def city_daily(fact: DataFrame) -> DataFrame:
    """Daily mean, nearest-rank p95 and count per city, pollutant and day.

    The p95 rank is taken over the city-day regardless of country (values
    ascending, then country with null first); a group gets the value at rank
    ``ceil(0.95 n)`` only when that row is its own country, else null.

    Rows are first counted per city-day, value and country, a partial
    aggregation that collapses repeated values on the map side. Running
    counts over those distinct values then locate the rank, and the mean and
    count follow from the same counts, so a city-day of any size never has
    its raw rows sorted in one task.
    """
    return daily_from_counts(value_counts(fact))


def value_counts(fact: DataFrame) -> DataFrame:
    """How often each value was read per city, pollutant and day (``_c``)."""
    rows = valued_facts(fact).select(
        "city", "state", "country", "pollutant_id",
        F.to_date("observed_at").alias("day"), "avg_value")
    return rows.groupBy(*DAILY_RANK_KEY, "country", "avg_value").agg(
        F.count(F.lit(1)).alias("_c"))


def daily_from_counts(counted: DataFrame) -> DataFrame:
    """The daily statistics from counted values."""
    order = Window.partitionBy(*DAILY_RANK_KEY).orderBy(
        F.col("avg_value").asc(), F.col("country").asc_nulls_first())
    running = counted.select(
        "*", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_cum"), F.sum("_c").over(Window.partitionBy(*DAILY_RANK_KEY)).alias("_n"))
    target = F.ceil(F.lit(Decimal("0.95")) * F.col("_n"))
    hit = (F.col("_cum") - F.col("_c") < target) & (target <= F.col("_cum"))
    daily = running.groupBy(*DAILY_GROUP_KEY).agg(
        exact_mean_of(F.sum(F.col("avg_value") * F.col("_c")), F.sum("_c"))
        .alias("avg_value_day"),
        F.max(F.when(hit, F.col("avg_value"))).alias("p95_value_day"),
        F.sum("_c").cast("bigint").alias("n_obs"),
    )
    return daily.select(*DAILY_COLUMNS)


def city_latest(fact: DataFrame) -> DataFrame:
    """Newest reading with a value per city and pollutant, from one station.

    Ties on time go to the smallest station, null last. An older valid reading
    beats a newer missing one.
    """
    kept = latest_per_key(
        valued_facts(fact), ("city", "state", "pollutant_id"),
        (F.col("observed_at").desc(), F.col("station").asc_nulls_last()))
    return kept.select(*LATEST_COLUMNS)


def pollutant_dimension(fact: DataFrame) -> DataFrame:
    """Distinct non-null pollutant ids of all fact rows, with a label."""
    return (fact.where(F.col("pollutant_id").isNotNull()).select("pollutant_id").distinct()
            .select("pollutant_id", F.col("pollutant_id").alias("pollutant_label")))
