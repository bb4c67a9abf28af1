"""Dashboard queries over the fact and the marts.

The "current level" of a city is read from its latest readings; the level is
the concentration ``avg_value`` itself, no index formula is applied. A city is
always the pair (state, city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions.values import exact_mean, exact_mean_of
from aerolog.operators.bands import UNKNOWN_BAND, with_band
from aerolog.operators.joins import join_on_keys
from aerolog.operators.ranking import latest_per_key, nearest_rank_by_counts
from aerolog.plans.marts import valued_facts
from aerolog.schemas import DOCUMENTED_POLLUTANTS


def city_average(latest: DataFrame) -> DataFrame:
    """Mean of the city's latest readings (one per pollutant), 8 decimals."""
    return latest.groupBy("state", "city").agg(exact_mean("avg_value").alias("avg_aqi"))


def city_maximum(latest: DataFrame) -> DataFrame:
    """Highest latest reading per city: the city's current level."""
    return latest.groupBy("state", "city").agg(F.max("avg_value").alias("max_aqi"))


def severity_distribution(maximum: DataFrame, bands: DataFrame) -> DataFrame:
    """Number and share of cities per severity band of their current level.

    Every band appears, plus 'Unknown' (order 0) for null or negative levels.
    """
    counted = (with_band(maximum, "max_aqi", bands, "severity")
               .groupBy("severity").agg(F.count(F.lit(1)).alias("n")))
    unknown = maximum.sparkSession.createDataFrame([(UNKNOWN_BAND, 0)], "severity string, band_order int")
    all_bands = unknown.unionByName(bands.select(F.col("band").alias("severity"), F.col("band_order").cast("int")))
    joined = all_bands.join(counted, "severity", "left")
    total = F.sum(F.coalesce(F.col("n"), F.lit(0))).over(Window.partitionBy())
    return joined.select(
        "severity", "band_order",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_cities"),
        F.when(total > 0, F.coalesce(F.col("n"), F.lit(0)) / total).otherwise(F.lit(0.0))
        .cast("double").alias("share"))


def city_map_points(maximum: DataFrame, fact: DataFrame) -> DataFrame:
    """Current level at the mean of the city's distinct station positions."""
    positions = (fact.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                 .select("state", "city", "latitude", "longitude").distinct()
                 .groupBy("state", "city")
                 .agg(F.avg(F.col("latitude").cast("decimal(20,6)")).alias("lat"),
                      F.avg(F.col("longitude").cast("decimal(20,6)")).alias("lon")))
    joined = join_on_keys(maximum, positions, ("state", "city"), "left")
    return joined.select("state", "city",
                         F.col("lat").cast("double").alias("latitude"),
                         F.col("lon").cast("double").alias("longitude"), "max_aqi")


def pollutant_trend(fact: DataFrame) -> DataFrame:
    """National daily mean per pollutant, every reading weighted equally."""
    return (valued_facts(fact).groupBy("pollutant_id", F.to_date("observed_at").alias("day"))
            .agg(exact_mean("avg_value").alias("avg_aqi"), F.count(F.lit(1)).alias("n_obs")))


def top_cities(average: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the highest average current level, ranked 1..k.

    A distributed top-k (each partition keeps its best k) feeds a k-row rank.
    """
    order = (F.col("avg_aqi").desc(), F.col("state").asc_nulls_first(),
             F.col("city").asc_nulls_first())
    top = average.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "state", "city", "avg_aqi")


# Keys that the daily rows of one list value are spread over.
SHARES = 32


def _list_selects(values: F.Column, column: F.Column) -> F.Column:
    """A null list selects anything; otherwise the value must be a list element."""
    return values.isNull() | F.coalesce(F.array_contains(values, column), F.lit(False))


def dashboard_filter(daily: DataFrame, views: DataFrame) -> DataFrame:
    """Apply every saved view's selections to the daily city statistics.

    A view is looked up by the values of its first list (cities, states or
    pollutants), so daily rows meet only views that name their value; a view
    without lists meets every row, as it selects them all. The other lists and
    the day range are checked on the pairs found. Each value is split over
    ``SHARES`` keys by the rows' hash, so neither a large city nor the views
    without lists gather their rows in one task.
    """
    lists = (("cities", "city"), ("states", "state"), ("pollutants", "pollutant_id"))
    chosen = F.lit("")
    values = F.array(F.lit(""))
    for name, column in reversed(lists):
        chosen = F.when(F.col(name).isNotNull(), column).otherwise(chosen)
        values = F.when(F.col(name).isNotNull(), F.array_distinct(F.array_compact(name))).otherwise(values)
    keyed = views.select("filter_id", "states", "cities", "pollutants", "day_from", "day_to",
                         chosen.alias("_by"), F.explode(values).alias("_value")).withColumn(
        "_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    rows = daily.select("*", F.explode(F.array(
        F.struct(F.lit("").alias("_by"), F.lit("").alias("_value")),
        *[F.struct(F.lit(c).alias("_by"), F.col(c).alias("_value")) for _, c in lists])).alias("_k")).select(
        *daily.columns, "_k.*", F.pmod(F.xxhash64("city", "state", "pollutant_id", "day"), F.lit(SHARES)).alias("_share"))
    selected = rows.join(keyed, ["_by", "_value", "_share"])
    for name, column in lists:
        selected = selected.where(_list_selects(F.col(name), F.col(column)))
    return selected.where((F.col("day_from").isNull() | (F.col("day") >= F.col("day_from")))
                          & (F.col("day_to").isNull() | (F.col("day") <= F.col("day_to")))).select(
        "filter_id", "city", "state", "country", "pollutant_id", "day", "avg_value_day", "p95_value_day", "n_obs")


def state_city_drilldown(fact: DataFrame) -> DataFrame:
    """Mean per pollutant at national, state and city level in one result.

    One rollup over (pollutant_id, state, city); the grouping id tells a null
    state from a national row, and the grand total is dropped.
    """
    rolled = (valued_facts(fact).rollup("pollutant_id", "state", "city")
              .agg(F.grouping_id().alias("_g"), exact_mean("avg_value").alias("avg_aqi"),
                   F.count(F.lit(1)).alias("n_obs")))
    level = (F.when(F.col("_g") == 0, F.lit("city")).when(F.col("_g") == 1, F.lit("state"))
             .when(F.col("_g") == 3, F.lit("national")))
    return (rolled.where(F.col("_g") != 7)
            .select(level.alias("level"), "pollutant_id", "state", "city", "avg_aqi", "n_obs"))


def dominant_pollutant(daily: DataFrame) -> DataFrame:
    """The pollutant with the highest daily mean per city and day."""
    kept = latest_per_key(daily, ("state", "city", "day"), (
        F.col("avg_value_day").desc(), F.col("pollutant_id").asc_nulls_last(),
        F.col("country").asc_nulls_first()))
    return kept.select("state", "city", "day", "pollutant_id", "avg_value_day")


# Output column of each documented pollutant in the pivot, in that order.
PIVOT_COLUMNS = dict(zip(DOCUMENTED_POLLUTANTS, ("pm2_5", "pm10", "no2", "so2", "co", "ozone", "nh3")))


def city_pollutant_pivot(latest: DataFrame) -> DataFrame:
    """One row per city with the latest value of each documented pollutant."""
    return latest.groupBy("state", "city").agg(*[
        F.max(F.when(F.col("pollutant_id") == F.lit(pid), F.col("avg_value"))).alias(name)
        for pid, name in PIVOT_COLUMNS.items()])


def national_daily_p95(fact: DataFrame) -> DataFrame:
    """Nearest-rank p50 and p95 of all readings per pollutant and day."""
    rows = valued_facts(fact).select("pollutant_id", F.to_date("observed_at").alias("day"),
                                     "avg_value")
    out = nearest_rank_by_counts(rows, ("pollutant_id", "day"), "avg_value",
                                 {"p50": 0.5, "p95": 0.95})
    return out.select("pollutant_id", "day", "p50", "p95", "n_obs")


def band_readings(fact: DataFrame, bands: DataFrame) -> DataFrame:
    """Readings per city, pollutant, day and severity band of their value."""
    return (with_band(fact, "avg_value", bands, "band")
            .select("state", "city", "pollutant_id", F.to_date("observed_at").alias("day"), "band")
            .groupBy("state", "city", "pollutant_id", "day", "band")
            .agg(F.count(F.lit(1)).alias("n_readings")))


def hourly_profile(fact: DataFrame) -> DataFrame:
    """Mean level per city, pollutant and hour of day."""
    return (valued_facts(fact)
            .groupBy("state", "city", "pollutant_id",
                     F.hour("observed_at").cast("int").alias("hour_of_day"))
            .agg(exact_mean("avg_value").alias("avg_value_hour"),
                 F.count(F.lit(1)).alias("n_obs")))


def daily_change(daily: DataFrame) -> DataFrame:
    """Change of each daily mean against the series' previous reported day."""
    w = Window.partitionBy("city", "state", "country", "pollutant_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_avg = F.lag("avg_value_day").over(w)
    out = daily.select("city", "state", "country", "pollutant_id", "day", "avg_value_day",
                       prev_day.alias("prev_day"), prev_avg.alias("prev_avg"))
    return out.select("*", F.datediff("day", "prev_day").cast("int").alias("days_between"),
                      (F.col("avg_value_day") - F.col("prev_avg")).cast("decimal(17,8)")
                      .alias("change"))


def city_rolling_mean(fact: DataFrame) -> DataFrame:
    """Seven-day trailing mean per city and pollutant, on days with readings.

    Daily sums and counts are aggregated first (map-side combined); the
    trailing window then runs over at most one row per day of a series.
    """
    per_day = (valued_facts(fact)
               .groupBy("state", "city", "pollutant_id", F.to_date("observed_at").alias("day"))
               .agg(F.sum("avg_value").alias("_s"), F.count(F.lit(1)).alias("_n")))
    w = (Window.partitionBy("state", "city", "pollutant_id")
         .orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    rolled = per_day.select("state", "city", "pollutant_id", "day",
                            F.sum("_s").over(w).alias("_s7"), F.sum("_n").over(w).alias("_n7"))
    return rolled.select("state", "city", "pollutant_id", "day",
                         exact_mean_of(F.col("_s7"), F.col("_n7")).alias("avg_7d"),
                         F.col("_n7").cast("bigint").alias("n_7d"))


def restrict(df: DataFrame, states=None, cities=None, pollutants=None,
             day_from=None, day_to=None, day_column: str = "day") -> DataFrame:
    """Restrict any mart to given states, cities, pollutants and day range.

    ``None`` leaves a dimension open; values compare exactly. Applied before
    aggregating, the filters reach the scan.
    """
    cond = F.lit(True)
    for column, values in (("state", states), ("city", cities), ("pollutant_id", pollutants)):
        if values is not None:
            cond = cond & F.col(column).isin([v for v in values if v is not None])
    if day_from is not None:
        cond = cond & (F.col(day_column) >= F.lit(day_from))
    if day_to is not None:
        cond = cond & (F.col(day_column) <= F.lit(day_to))
    return df.where(cond)
