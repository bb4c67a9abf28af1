"""Comparing stations with those nearby, and pollutants with each other."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.functions.values import exact_mean_of
from aerolog.operators.joins import join_on_keys
from aerolog.operators.ranking import latest_per_key
from aerolog.plans.marts import valued_facts
from aerolog.session import checkpoint_root

STATION = ("state", "city", "station")
OTHER = tuple(f"near_{c}" for c in STATION)
CUBE = ("x", "y", "z")
EARTH_KM = 6371.0
# The places of fewer stations than this are sent to every task; more are joined by a shuffle.
FEW_STATIONS = 20_000


def station_positions(fact: DataFrame) -> DataFrame:
    """Each station's newest valid position in degrees; stations without one are left out."""
    valid = fact.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
    kept = latest_per_key(valid, STATION, (F.desc("observed_at"), F.desc("latitude"), F.desc("longitude")))
    return kept.select(*STATION, F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along a great circle between two positions in degrees."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + (
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


class Surroundings:
    """Stations with a position, numbered (``id``), in cubes of space as wide as a radius.

    Stations at most the radius apart lie in the same or touching cubes, at any latitude.
    """

    def __init__(self, fact: DataFrame, radius_km: float):
        checkpoint_root(fact.sparkSession)
        self.radius_km = radius_km
        lat, lon = F.radians("lat"), F.radians("lon")
        width = EARTH_KM / max(radius_km, 1e-3)
        cube = [F.floor(c * width) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
        placed = station_positions(fact).select("*", *[c.alias(a) for c, a in zip(cube, CUBE, strict=True)])
        self.stations = placed.withColumn("id", F.monotonically_increasing_id()).checkpoint()
        self.few = self.stations.count() < FEW_STATIONS

    def seen_from(self) -> DataFrame:
        """Each station (``near_...``) once for every cube with stations that may have it nearby."""
        around = self.stations.select(*[F.col(c).alias(f"near_{c}") for c in (*STATION, "lat", "lon", "id")], *CUBE)
        for axis in CUBE:
            around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
        return around.join(self.stations.select(*CUBE).distinct(), [*CUBE], "left_semi")

    def placed(self, readings: DataFrame, places: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Readings with the places of their stations."""
        return join_on_keys(readings, F.broadcast(places) if self.few else places, keys)

    def within_reach(self, pairs: DataFrame) -> DataFrame:
        """The pairs of different stations that lie at most the radius apart, with ``km``."""
        km = distance_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
        return (pairs.where(F.col("id") != F.col("near_id")).withColumn("km", km)
                .where(F.col("km") <= math.nextafter(self.radius_km, math.inf)))


def nearby_stations(fact: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Ordered pairs of different stations at most ``radius_km`` apart, with ``km``."""
    around = Surroundings(fact, radius_km)
    return around.within_reach(around.stations.join(around.seen_from(), [*CUBE])).select(*STATION, *OTHER, "km")


def paired_with_neighbours(readings: DataFrame, others: DataFrame, around: Surroundings) -> DataFrame:
    """Each reading beside those of the same pollutant and time at stations nearby (``near_value``).

    Readings meet by cube, pollutant and time, so what is shuffled grows with
    the readings and not with the number of neighbours that a station has.
    """
    value = others.select(*[F.col(s).alias(o) for s, o in zip(STATION, OTHER, strict=True)], "pollutant_id", "observed_at",
                          F.col("avg_value").alias("near_value"))
    met = join_on_keys(around.placed(readings, around.stations, STATION), around.placed(value, around.seen_from(), OTHER),
                       (*CUBE, "pollutant_id", "observed_at"))
    return around.within_reach(met)


def nearby_station_bias(fact: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """How far each station reads above or below its neighbours at the same times, per pollutant."""
    valued = valued_facts(fact).where(F.col("pollutant_id").isNotNull())
    readings = valued.select(*STATION, "pollutant_id", "observed_at", "avg_value")
    around = Surroundings(fact, radius_km)
    per_neighbour = paired_with_neighbours(readings, readings, around).groupBy("id", "pollutant_id", "near_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("avg_value") - F.col("near_value")).alias("total"))
    per_station = per_neighbour.groupBy("id", "pollutant_id").agg(
        F.sum("n").alias("n_pairs"), F.count(F.lit(1)).alias("n_neighbours"),
        exact_mean_of(F.sum("total"), F.sum("n"), out_type="decimal(17,8)").alias("mean_difference"))
    return per_station.join(around.stations, "id").select(*STATION, "pollutant_id", "n_pairs", "n_neighbours", "mean_difference")


def pollutant_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of every two pollutants that stations of a city report at the same time.

    A station's readings of one time (one per pollutant) are gathered and
    paired in place, so readings are shuffled once and never joined with themselves.
    """
    readings = valued_facts(fact).where(F.col("pollutant_id").isNotNull())
    together = readings.groupBy(*STATION, "observed_at").agg(F.sort_array(F.collect_list(F.struct(
        F.col("pollutant_id").alias("id"), F.col("avg_value").cast("double").alias("v")))).alias("r"))
    pairs = F.flatten(F.transform("r", lambda a: F.transform(
        F.filter("r", lambda b: b["id"] > a["id"]),
        lambda b: F.struct(a["id"].alias("pollutant_a"), b["id"].alias("pollutant_b"), a["v"].alias("a"), b["v"].alias("b")))))
    paired = together.where(F.size("r") > 1).select("state", "city", F.inline(pairs))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Not corr(), which divides by zero where a value never varies, before the condition is looked at.
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("a", "b"), spread)))
    return paired.groupBy("state", "city", "pollutant_a", "pollutant_b").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.when(varied, F.round(within, 8)).alias("correlation"))
