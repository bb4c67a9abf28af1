"""Classifying values into ordered bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_BAND = "Unknown"


def with_band(df: DataFrame, value: str, bands: DataFrame, name: str) -> DataFrame:
    """Append the band of ``value``: the lowest-ordered band whose upper bound is
    null or at least the value, for values of zero and above; 'Unknown' otherwise.

    ``bands`` has ``band``, ``band_order`` and ``upper_bound``; the plan gathers
    it into one sorted array that every row looks its band up in.
    """
    table = bands.agg(F.sort_array(F.collect_list(F.struct("band_order", "upper_bound", "band"))).alias("_bands"))
    return (df.crossJoin(F.broadcast(table))
            .withColumn(name, _band_of(F.col(value), F.col("_bands"))).drop("_bands"))


def _band_of(value: Column, bands: Column) -> Column:
    holds = F.filter(bands, lambda b: b["upper_bound"].isNull() | (value <= b["upper_bound"]))
    return F.when(value >= 0, F.coalesce(F.get(holds, F.lit(0))["band"], F.lit(UNKNOWN_BAND))).otherwise(UNKNOWN_BAND)
