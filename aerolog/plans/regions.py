"""Pollution across places and days: regional episodes, daily maps and trends."""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions.values import exact_mean
from aerolog.operators.bands import with_band
from aerolog.operators.components import smallest_reachable
from aerolog.operators.joins import join_on_keys
from aerolog.plans.marts import valued_facts
from aerolog.plans.neighbours import EARTH_KM, OTHER, STATION, distance_km, nearby_stations, station_positions
from aerolog.session import checkpoint_root

HOUR = "interval 1 hour"


# ------------------------------------------------------------ regional episodes

def high_runs(fact: DataFrame, bands: DataFrame, lowest_band: int = 3) -> DataFrame:
    """Unbroken runs of high readings at one station: none is over an hour after the one before."""
    high = bands.where(F.col("band_order") >= lowest_band).select("band")
    readings = with_band(valued_facts(fact), "avg_value", bands, "band").join(high, "band", "left_semi")
    series = Window.partitionBy(*STATION, "pollutant_id").orderBy("observed_at")
    before = F.lag("observed_at").over(series)
    fresh = before.isNull() | (F.col("observed_at") > before + F.expr(HOUR))
    return (readings.withColumn("_fresh", fresh.cast("int")).withColumn("_run", F.sum("_fresh").over(series))
            .groupBy(*STATION, "pollutant_id", "_run")
            .agg(F.min("observed_at").alias("started"), F.max("observed_at").alias("ended"),
                 F.count(F.lit(1)).alias("n"), F.max("avg_value").alias("peak")).drop("_run"))


def touching_runs(runs: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs of runs at stations nearby, the second of which starts during the first or within an hour after it.

    Runs are matched by the day on which the second starts, so a station's
    whole history is never compared with that of its neighbour.
    """
    until = F.col("ended") + F.expr(HOUR)
    days = F.explode(F.sequence(F.to_date("started"), F.to_date(until)))
    first = runs.select(*STATION, "pollutant_id", "run", F.col("started").alias("since"), until.alias("until"), days.alias("day"))
    second = runs.select(*[F.col(s).alias(o) for s, o in zip(STATION, OTHER, strict=True)], "pollutant_id",
                         F.col("run").alias("near_run"), "started", F.to_date("started").alias("day"))
    pairs = join_on_keys(join_on_keys(first, near, STATION), second, (*OTHER, "pollutant_id", "day"))
    return pairs.where(F.col("started").between(F.col("since"), F.col("until"))).select("run", "near_run")


def regional_episodes(fact: DataFrame, bands: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """High readings that hang together over neighbouring stations and successive hours, one row per episode.

    Readings are first joined into runs at their own station; only runs are
    linked across stations, so long episodes take few links.
    """
    checkpoint_root(fact.sparkSession)
    runs = high_runs(fact, bands).withColumn("run", F.monotonically_increasing_id()).checkpoint()
    linked = smallest_reachable(touching_runs(runs, nearby_stations(fact, radius_km)), "run", "near_run")
    episode = F.coalesce("component", "run")
    place = F.struct(*STATION)
    first = F.min(F.struct("started", *STATION))
    return (runs.join(linked.withColumnRenamed("node", "run"), "run", "left")
            .groupBy("pollutant_id", episode.alias("episode"))
            .agg(first.alias("first"), F.max("ended").alias("ended"), F.sum("n").alias("n_readings"),
                 F.count_distinct(place).alias("n_stations"), F.max("peak").alias("peak"))
            .select("pollutant_id", "first.*", "ended", "n_readings", "n_stations", "peak"))


# ------------------------------------------------------------ daily maps

def grid_around(stations: DataFrame, step: Decimal, radius_km: float) -> DataFrame:
    """Grid points at most ``radius_km`` from each station, with ``km``.

    The points of a station are counted off from its position: rows within the
    radius north and south, then on each row the longitudes that a circle of
    that radius can reach, all of them where it holds a pole.
    """
    angle = radius_km / EARTH_KM
    reach, size, around = math.degrees(angle), float(step), int(360 / step)
    top = int(90 / step)
    rows = F.sequence(F.greatest(F.floor((F.col("lat") - reach) / size), F.lit(-top)).cast("int"),
                      F.least(F.ceil((F.col("lat") + reach) / size), F.lit(top)).cast("int"))
    wide = F.abs("lat") + reach >= 90
    half = F.when(wide, 180.0).otherwise(F.degrees(F.asin(math.sin(angle) / F.cos(F.radians("lat")))))
    west = F.floor((F.col("lon") - half) / size).cast("int")
    east = F.least(F.ceil((F.col("lon") + half) / size).cast("int"), west + (around - 1))
    column = F.pmod(F.col("column") + around // 2, F.lit(around)) - around // 2
    points = (stations.select("*", F.explode(rows).alias("row"), west.alias("west"), east.alias("east"))
              .select("*", F.explode(F.sequence("west", "east")).alias("column"))
              .withColumn("latitude", (F.col("row") * F.lit(step)).cast("decimal(5,2)"))
              .withColumn("longitude", (column * F.lit(step)).cast("decimal(5,2)")))
    km = distance_km(F.col("lat"), F.col("lon"), F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    return (points.withColumn("km", km).where(F.col("km") <= math.nextafter(radius_km, math.inf))
            .select(*STATION, "latitude", "longitude", "km"))


def daily_pollution_grid(fact: DataFrame, step: Decimal = Decimal("0.05"), radius_km: float = 10.0) -> DataFrame:
    """Each day's level per pollutant on a regular grid, from the stations around each point.

    A station counts by its daily mean, with the inverse square of its distance
    (of at least 100 m) as weight.
    """
    value = F.sum("avg_value").cast("double") / F.count("avg_value")
    daily = (valued_facts(fact).groupBy(*STATION, "pollutant_id", F.to_date("observed_at").alias("day"))
             .agg(value.alias("value")))
    weight = F.pow(F.greatest("km", F.lit(0.1)), F.lit(-2.0))
    near = join_on_keys(daily, grid_around(station_positions(fact), step, radius_km), STATION).withColumn("weight", weight)
    mean = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    return near.groupBy("latitude", "longitude", "pollutant_id", "day").agg(
        F.least(F.greatest(mean, F.min("value")), F.max("value")).alias("estimate"),  # rounding stays within the values
        F.count(F.lit(1)).alias("n_stations"))


# ------------------------------------------------------------ trends

BLOCK = 1 << 20  # pairs of days held at once


def _pairs(day: np.ndarray, units: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Change and days between of every pair of days, in blocks."""
    n = len(day)
    rows = max(1, BLOCK // n)
    for start in range(0, n - 1, rows):
        first, second = np.nonzero(np.arange(n) > np.arange(start, min(start + rows, n))[:, None])
        yield units[second] - units[first + start], day[second] - day[first + start]


def _slope_of_rank(day: np.ndarray, units: np.ndarray, rank: int) -> float:
    """The slope of the given rank among all pairs, found 16 bits at a time, so slopes are never held together."""
    prefix = 0
    for shift in (48, 32, 16, 0):
        counts = np.zeros(1 << 16, dtype=np.int64)
        for change, days in _pairs(day, units):
            bits = (change / days + 0.0).view(np.uint64)  # adding 0.0 turns -0.0 into 0.0
            negative = bits >> np.uint64(63) == 1
            ordered = np.where(negative, ~bits, bits | np.uint64(1 << 63))  # sorts as the slopes do
            if shift < 48:
                ordered = ordered[ordered >> np.uint64(shift + 16) == prefix]
            counts += np.bincount((ordered >> np.uint64(shift)).astype(np.int64) & 0xFFFF, minlength=1 << 16)
        total = np.cumsum(counts)
        digit = int(np.searchsorted(total, rank, side="right"))
        rank -= int(total[digit] - counts[digit])
        prefix = prefix << 16 | digit
    bits = prefix ^ (1 << 63) if prefix >> 63 else prefix ^ ((1 << 64) - 1)
    return float(np.array([bits], dtype=np.uint64).view(np.float64)[0])


def trend(day: np.ndarray, units: np.ndarray) -> tuple[float, int, float]:
    """Median slope over all pairs of days, rising minus falling pairs, and the chance of so many without a trend.

    Theil-Sen slope and Mann-Kendall test with the correction for equal values.
    ``day`` ascends; ``units`` are whole numbers. Memory grows with the number of days only.
    """
    n = len(day)
    pairs = n * (n - 1) // 2
    middle = {(pairs - 1) // 2, pairs // 2}
    slope = sum(_slope_of_rank(day, units, rank) for rank in middle) / len(middle)
    s = sum(int(np.sign(change).sum()) for change, _ in _pairs(day, units))
    if s == 0:
        return slope, 0, 1.0
    ties = [int(t) for t in np.unique(units, return_counts=True)[1]]
    variance = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18
    return slope, s, round(math.erfc((abs(s) - 1) / math.sqrt(2 * variance)), 6)


def city_trend_test(fact: DataFrame) -> DataFrame:
    """Whether each city's daily means rise or fall, per pollutant: robust slope, score and significance."""
    group = ("state", "city", "pollutant_id")
    daily = (valued_facts(fact).groupBy(*group, F.to_date("observed_at").alias("day")).agg(exact_mean("avg_value").alias("mean")))
    series = daily.select(*group, F.unix_date("day").cast("long").alias("day"),
                          (F.col("mean") * 10**8).cast("long").alias("units"))

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < 2:
            return pd.DataFrame(columns=[*group, "n_days", "slope_per_day", "s", "p_value"])
        rows = rows.sort_values("day")
        slope, s, p = trend(rows["day"].to_numpy(), rows["units"].to_numpy())
        out = rows[list(group)].head(1)
        return out.assign(n_days=len(rows), slope_per_day=slope / 10**8, s=s, p_value=p)

    return series.groupBy(*group).applyInPandas(
        test, "state string, city string, pollutant_id string, n_days bigint, slope_per_day double, s bigint, p_value double")
