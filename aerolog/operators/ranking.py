"""Top-1 per group and nearest-rank percentiles, as window plans.

Top-1 uses ``row_number() == 1``, which Spark plans as a ``WindowGroupLimit``
in two phases: a partial limit before the shuffle keeps one row per key and
map partition (the map-side combine that collapses repeated landings), and the
final window after it. Null keys group together, as in SQL ``PARTITION BY``.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order``.

    ``order`` must make the choice total (for example by ending with a column
    that is unique within a key); otherwise the kept row is arbitrary.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")



def nearest_rank_by_counts(df: DataFrame, group_keys: Sequence[str], value: str,
                           fractions: dict, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Exact nearest-rank percentiles that scale to groups of any size.

    Rows are first counted per group and distinct value (a partial aggregation,
    so a hot group is collapsed on the map side); the running count over the
    distinct values then locates rank ``ceil(f * n)`` for every fraction. The
    window sees one row per distinct value, never the raw rows of a group.

    ``fractions`` maps an output column to a fraction. Also returns ``n_obs``.
    ``extra_aggs`` are computed over the per-value counts (column ``_c``).
    """
    counted = df.groupBy(*group_keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = (Window.partitionBy(*group_keys).orderBy(F.col(value).asc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*group_keys)
    running = (counted.withColumn("_cum", F.sum("_c").over(w_run))
               .withColumn("_n", F.sum("_c").over(w_all)))
    aggs = []
    for name, fraction in fractions.items():
        target = F.ceil(F.lit(Decimal(str(fraction))) * F.col("_n"))
        hit = (F.col("_cum") - F.col("_c") < target) & (target <= F.col("_cum"))
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
    return running.groupBy(*group_keys).agg(
        *aggs, F.sum("_c").cast("bigint").alias("n_obs"), *extra_aggs)
