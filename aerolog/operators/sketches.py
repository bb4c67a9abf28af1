"""Approximate aggregates for very large logs, built on Spark's mergeable sketches.

Both sketches aggregate partially on the map side and merge after the
shuffle, so a hot group costs one small sketch per map partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_quantile(df: DataFrame, keys: Sequence[str], value: str, fraction: float,
                    out: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """A value of each group whose rank is within n / accuracy of the quantile.

    The result is always a value that occurs in the group. Also returns the
    exact ``n_obs``.
    """
    return df.groupBy(*keys).agg(
        F.percentile_approx(value, fraction, accuracy).alias(out),
        F.count(F.lit(1)).alias("n_obs"))


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, out: str,
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(out))
