"""Approximate and robust statistics of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.operators.joins import join_on_keys
from aerolog.operators.sketches import approx_distinct, approx_quantile
from aerolog.plans.marts import valued_facts

DAY_GROUP = ("city", "state", "pollutant_id", "day")


def approx_city_daily_p95(fact: DataFrame) -> DataFrame:
    """Sketch-based p95 per city, pollutant and day (country ignored)."""
    rows = valued_facts(fact).select("city", "state", "pollutant_id",
                                     F.to_date("observed_at").alias("day"), "avg_value")
    out = approx_quantile(rows, DAY_GROUP, "avg_value", 0.95, "approx_p95")
    return out.select(*DAY_GROUP, "approx_p95", "n_obs")


def approx_distinct_stations(fact: DataFrame) -> DataFrame:
    """Estimated distinct stations per state (0 when all stations are null)."""
    return approx_distinct(fact, ("state",), "station", "approx_stations")


def iterative_outlier_trim(fact: DataFrame, k: float = 3.0) -> DataFrame:
    """Daily city mean after repeatedly dropping values beyond k population SDs.

    Each round is one distributed aggregation over the values still kept;
    the driver only checks whether any group dropped a value. The kept rows
    are checkpointed every round, so lineage stays short however many rounds
    the data needs. Groups that converge simply stop dropping.
    """
    rows = valued_facts(fact).select(
        "city", "state", "pollutant_id", F.to_date("observed_at").alias("day"),
        F.col("avg_value").cast("double").alias("v"))
    totals = rows.groupBy(*DAY_GROUP).agg(F.count(F.lit(1)).alias("n_total"))
    kept = rows
    round_log = None
    round_no = 0
    while True:  # every round but the last drops a value
        round_no += 1
        stats = kept.groupBy(*DAY_GROUP).agg(F.avg("v").alias("_m"),
                                             F.stddev_pop("v").alias("_s"),
                                             (F.min("v") < F.max("v")).alias("_varied"))
        marked = join_on_keys(kept, stats, DAY_GROUP).select(
            *kept.columns,
            # Equal values never go: their mean may differ from them by rounding.
            (F.col("_varied") & (F.abs(F.col("v") - F.col("_m")) > F.lit(k) * F.col("_s"))).alias("_drop"))
        marked = marked.checkpoint()
        dropped = (marked.where("_drop").select(*DAY_GROUP).distinct()
                   .withColumn("round", F.lit(round_no)))
        if dropped.isEmpty():
            break
        round_log = dropped if round_log is None else round_log.unionByName(dropped)
        kept = marked.where(~F.col("_drop")).drop("_drop")
    final = kept.groupBy(*DAY_GROUP).agg(F.avg("v").alias("trimmed_mean"),
                                         F.count(F.lit(1)).alias("n_kept"))
    out = join_on_keys(totals, final, DAY_GROUP).select(
        *DAY_GROUP, "trimmed_mean", "n_kept",
        (F.col("n_total") - F.col("n_kept")).alias("n_removed"))
    if round_log is None:
        return out.withColumn("n_rounds", F.lit(0))
    rounds = round_log.groupBy(*DAY_GROUP).agg(F.count(F.lit(1)).cast("int").alias("n_rounds"))
    joined = join_on_keys(out, rounds, DAY_GROUP, "left")
    return joined.select(*out.columns, F.coalesce(F.col("n_rounds"), F.lit(0)).alias("n_rounds"))
