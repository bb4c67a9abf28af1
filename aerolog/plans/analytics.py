"""Modelling queries: city segments, next-day forecasts, gap filling, anomaly scores.

These have no single correct output; each is built for its purpose and its
tests check it against held-out data or a brute-force computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.operators.joins import join_on_keys
from aerolog.operators.ranking import nearest_rank_by_counts
from aerolog.plans.dashboards import PIVOT_COLUMNS
from aerolog.plans.marts import valued_facts
from aerolog.plans.neighbours import Surroundings, paired_with_neighbours
from aerolog.session import checkpoint_root

CITY = ("state", "city")


# ------------------------------------------------------------ city segments

def city_features(fact: DataFrame) -> DataFrame:
    """One row per city: the mean of each documented pollutant and the shape of
    its daily cycle (mean of all valued readings per hour, relative to the
    city's overall mean). Missing features are 0 after scaling."""
    rows = valued_facts(fact).select(*CITY, "pollutant_id", F.hour("observed_at").alias("h"),
                                     F.col("avg_value").cast("double").alias("v"))
    mix = rows.groupBy(*CITY).agg(*[
        F.avg(F.when(F.col("pollutant_id") == pid, F.col("v"))).alias(name)
        for pid, name in PIVOT_COLUMNS.items()], F.avg("v").alias("_all"),
        F.count(F.lit(1)).alias("n_readings"))
    hours = rows.groupBy(*CITY).agg(*[
        F.avg(F.when(F.col("h") == h, F.col("v"))).alias(f"h{h:02d}") for h in range(24)])
    feats = join_on_keys(mix, hours, CITY).select(
        *[c for c in mix.columns if c != "_all"],
        *[(F.col(f"h{h:02d}") / F.col("_all")).alias(f"h{h:02d}") for h in range(24)])
    return feats


def city_profile_clusters(fact: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster cities by pollutant mix and daily cycle with k-means (MLlib).

    Features are standardised so that concentrations and cycle shape weigh
    alike. A feature a city never reported counts as average, not as clean air,
    and stays null in the result; k is capped by the number of cities.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    checkpoint_root(fact.sparkSession)
    feats = city_features(fact).checkpoint()  # one row per city, read several times below
    cols = list(PIVOT_COLUMNS.values()) + [f"h{h:02d}" for h in range(24)]
    summary = feats.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols]).first()
    shown = [*CITY, "cluster", "n_readings", *PIVOT_COLUMNS.values()]
    if summary["_n"] < 2:
        return feats.withColumn("cluster", F.lit(0)).select(*shown)
    filled = feats.select("*", *[F.coalesce(F.col(c), F.lit(summary[c] or 0.0)).alias(f"_{c}") for c in cols])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{c}" for c in cols], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=max(1, min(k, summary["_n"])), seed=seed),
    ])
    return pipeline.fit(filled).transform(filled).select(*shown)


# ------------------------------------------------------------ forecasts

def daily_series(fact: DataFrame) -> DataFrame:
    """Daily mean per city and pollutant (all countries together)."""
    return (valued_facts(fact)
            .groupBy(*CITY, "pollutant_id", F.to_date("observed_at").alias("day"))
            .agg(F.avg(F.col("avg_value").cast("double")).alias("mean"),
                 F.count(F.lit(1)).alias("n_obs")))


def forecast_from_series(series: DataFrame, window_days: int = 7) -> DataFrame:
    """Next-day mean of each series from its last days.

    The forecast is the mean of the series over its last ``window_days``
    reported days plus the least-squares trend over those days carried one
    day ahead, damped by half. Only the series' last day gets a forecast.
    """
    w_last = Window.partitionBy(*CITY, "pollutant_id").orderBy(F.desc("day"))
    ranked = series.withColumn("_r", F.row_number().over(w_last)).where(
        F.col("_r") <= window_days)
    x = F.unix_date("day").cast("double")
    agg = ranked.groupBy(*CITY, "pollutant_id").agg(
        F.max("day").alias("last_day"), F.avg("mean").alias("_level"),
        F.regr_slope(F.col("mean"), x).alias("_slope"), F.avg(x).alias("_xbar"),
        F.count(F.lit(1)).alias("n_days_used"))
    ahead = F.unix_date(F.date_add("last_day", 1)).cast("double") - F.col("_xbar")
    forecast = F.col("_level") + F.lit(0.5) * F.coalesce(F.col("_slope"), F.lit(0.0)) * ahead
    return agg.select(*CITY, "pollutant_id", "last_day",
                      F.date_add("last_day", 1).alias("forecast_day"),
                      F.greatest(forecast, F.lit(0.0)).alias("forecast_mean"), "n_days_used")


def daily_mean_forecast(fact: DataFrame) -> DataFrame:
    """Forecast each city's next-day mean per pollutant."""
    return forecast_from_series(daily_series(fact))


# ------------------------------------------------------------ gap filling

STATION_SERIES = ("station", "city", "state", "pollutant_id")


def missing_value_imputation(fact: DataFrame, max_gap_hours: int = 3, radius_km: float = 25.0) -> DataFrame:
    """Estimates for readings flagged missing; only readings flagged ok are evidence.

    First choice: linear interpolation between the same station's nearest
    valid readings before and after, when both lie within ``max_gap_hours``.
    Otherwise the mean of the same pollutant at the same time at stations
    within ``radius_km``, nearer ones weighing more. Readings with neither
    stay unfilled (no row).
    """
    usable = F.col("dq_flag") == "ok"
    seconds = F.unix_seconds(F.col("observed_at").cast("timestamp"))
    known = F.when(usable, F.struct(seconds.alias("t"), F.col("avg_value").cast("double").alias("v")))
    w = Window.partitionBy(*STATION_SERIES).orderBy("observed_at")
    series = fact.select(
        *STATION_SERIES, "observed_at", "dq_flag", seconds.alias("_t"),
        F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_a"),
        F.first(known, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_b"))
    a, b, limit = F.col("_a"), F.col("_b"), max_gap_hours * 3600
    between = F.when((F.col("_t") - a["t"] <= limit) & (b["t"] - F.col("_t") <= limit),
                     a["v"] + (b["v"] - a["v"]) * (F.col("_t") - a["t"]) / (b["t"] - a["t"]))
    missing = series.where(F.col("dq_flag") == "missing").select(*STATION_SERIES, "observed_at", between.alias("_value"))
    pairs = paired_with_neighbours(missing.where(F.col("_value").isNull()), fact.where(usable),
                                   Surroundings(fact, radius_km))
    weight = 1 / (F.col("km") + 1)  # stations on one spot don't outweigh all others
    nearby = pairs.groupBy(*STATION_SERIES, "observed_at").agg(
        (F.sum(weight * F.col("near_value").cast("double")) / F.sum(weight)).alias("imputed_value"))
    return (missing.where(F.col("_value").isNotNull()).withColumnRenamed("_value", "imputed_value")
            .withColumn("method", F.lit("station_interpolation"))
            .unionByName(nearby.withColumn("method", F.lit("nearby_stations"))))


# ------------------------------------------------------------ anomaly scores

def reading_anomaly_scores(fact: DataFrame) -> DataFrame:
    """Score each valued reading against its station's usual level at that hour
    and against the other stations of its city at the same time.

    ``station_score`` is the robust z-score (value minus median, over 1.4826
    times the median absolute deviation) within station, pollutant and hour
    of day, its scale floored at 5% of the median; ``city_score`` is the
    value's deviation from the city median at the same time over the same
    scale. Medians are exact nearest-rank values
    computed from per-value counts, so busy stations scale. ``score`` is the
    larger magnitude of the two.
    """
    rows = valued_facts(fact).select(*STATION_SERIES, "observed_at",
                                     F.hour("observed_at").alias("hour_of_day"), "avg_value")
    base_keys = ("station", "city", "state", "pollutant_id", "hour_of_day")
    med = nearest_rank_by_counts(rows, base_keys, "avg_value", {"_med": 0.5}).drop("n_obs")
    with_med = join_on_keys(rows, med, base_keys)
    dev = with_med.withColumn("_dev", F.abs(F.col("avg_value") - F.col("_med")))
    mad = nearest_rank_by_counts(dev, base_keys, "_dev", {"_mad": 0.5}).drop("n_obs")
    scored = join_on_keys(dev, mad, base_keys)
    # A station that repeats one value has no spread; a floor of 5% of its
    # median (and a tiny absolute one) keeps its scores finite and comparable.
    scale = F.greatest(F.col("_mad").cast("double") * F.lit(1.4826),
                       F.abs(F.col("_med").cast("double")) * F.lit(0.05), F.lit(1e-3))
    station_score = (F.col("avg_value") - F.col("_med")).cast("double") / scale
    city_keys = ("city", "state", "pollutant_id", "observed_at")
    city_med = nearest_rank_by_counts(rows, city_keys, "avg_value", {"_cmed": 0.5})
    out = join_on_keys(scored, city_med, city_keys, "left").select(
        *STATION_SERIES, "observed_at", "avg_value",
        station_score.alias("station_score"),
        F.when(F.col("n_obs") > 1, (F.col("avg_value") - F.col("_cmed")).cast("double") / scale)
        .alias("city_score"))
    return out.withColumn("score", F.greatest(F.abs("station_score"),
                                              F.coalesce(F.abs("city_score"), F.lit(0.0))))
