"""How results developed as batches landed: latest readings, severity bands, daily means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolog.functions.values import exact_mean
from aerolog.operators.bands import with_band
from aerolog.operators.batches import Batches
from aerolog.operators.joins import join_on_keys
from aerolog.operators.timeline import best_over_time, changes
from aerolog.plans.incremental import LATEST_GROUP, FactStore, LatestStore
from aerolog.plans.staging import staged_readings
from aerolog.schemas import LATEST_COLUMNS, READING_KEY
from aerolog.session import checkpoint_root

CITY = ("state", "city")
READING_VALUES = ("country", "avg_value", "min_value", "max_value")
CHANGES = ("city string, state string, pollutant_id string, country string, observed_at timestamp_ntz, avg_value decimal(12,4), "
           "min_value decimal(12,4), max_value decimal(12,4), valid_from timestamp")


# Landing times fewer than this are sent to every task; more are joined by a shuffle.
SMALL_NUMBERING = 1_000_000


class LandingOrder:
    """Landing batches of some staged rows, numbered from 1 in order of their time; 0 stands for what was before them."""

    def __init__(self, staged: DataFrame):
        checkpoint_root(staged.sparkSession)
        times = staged.select("ingested_at").distinct().withColumn("day", F.to_date("ingested_at"))
        earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
        days = times.groupBy("day").count().select("day", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
        place = F.row_number().over(Window.partitionBy("day").orderBy("ingested_at"))
        self.numbers = (times.withColumn("place", place).join(days, "day")
                        .select("ingested_at", (F.col("before") + F.col("place")).alias("number")).checkpoint())
        n = self.numbers.count()
        self.levels = (n + 1).bit_length()
        self.lookup = F.broadcast(self.numbers) if n < SMALL_NUMBERING else self.numbers

    def time_of(self, df: DataFrame, number: str, name: str) -> DataFrame:
        """Replace a column of batch numbers by their times; null stays null."""
        times = self.lookup.select(F.col("number").alias(number), F.col("ingested_at").alias(name))
        return df.join(times, number, "left").drop(number)


def stored_staging(raw: DataFrame) -> DataFrame:
    """Landed records typed and stored, so that several steps may use them and each record is parsed only once."""
    checkpoint_root(raw.sparkSession)
    return staged_readings(raw).checkpoint()


def landed_versions(staged: DataFrame, batches: LandingOrder) -> DataFrame:
    """Timed staged rows with the number of the batch that landed them (``start``)."""
    timed = staged.where(F.col("observed_at").isNotNull()).join(batches.lookup, "ingested_at")
    return timed.select(*READING_KEY, *READING_VALUES, "record_hash", F.col("number").alias("start"))


def standing_versions(versions: DataFrame, facts: FactStore, latest: LatestStore, part: int) -> DataFrame:
    """What the cities of new versions held before, as versions of batch 0.

    Where a latest reading itself gets a new version an older one may take
    over, so all facts of its group count; elsewhere the latest one is enough.
    """
    before = join_on_keys(latest.with_station(part), versions.select(*CITY).distinct(), CITY, "left_semi")
    replaced = join_on_keys(before, versions.select(*READING_KEY).distinct(), READING_KEY, "left_semi")
    groups = replaced.select(*LATEST_GROUP).distinct()
    stored = (join_on_keys(before, groups, LATEST_GROUP, "left_anti").select(*READING_KEY, *READING_VALUES)
              .unionByName(facts.read_groups(groups, part - 1).select(*READING_KEY, *READING_VALUES)))
    return stored.select("*", F.lit("").alias("record_hash"), F.lit(0).cast("long").alias("start"))


def value_intervals(versions: DataFrame) -> DataFrame:
    """When each reading held which values, from ``start`` to ``end`` (null: still).

    Of a batch's versions the greatest fingerprint counts. Repeated landings of
    unchanged values are one interval.
    """
    reading = Window.partitionBy(*READING_KEY)
    by_landing = reading.orderBy("start", "record_hash")
    kept = (versions.withColumn("_next", F.lead("start").over(by_landing))
            .where(F.col("_next").isNull() | (F.col("_next") > F.col("start")))
            .withColumn("_values", F.struct(*READING_VALUES)))
    by_time = reading.orderBy("start")
    moved = (kept.withColumn("_before", F.lag("_values").over(by_time))
             .where(~F.col("_values").eqNullSafe(F.col("_before"))))
    return moved.select(*READING_KEY, *READING_VALUES, "start", F.lead("start").over(by_time).alias("end"))


def latest_changes(versions: DataFrame, levels: int) -> DataFrame:
    """Batches at which the row of a group in the latest-reading mart changed: ``at``, ``row`` (null: none) and ``until``."""
    candidate = F.struct(  # newest reading first, then the smallest station, null last
        (-F.unix_seconds(F.col("observed_at").cast("timestamp"))).alias("age"), F.col("station").isNull().alias("unnamed"),
        "station", F.struct("country", "observed_at", "avg_value", "min_value", "max_value").alias("row"))
    valued = value_intervals(versions).where(F.col("avg_value").isNotNull())
    spans = valued.select(*LATEST_GROUP, "start", "end", candidate.alias("candidate"))
    timeline = best_over_time(spans, LATEST_GROUP, levels)
    return changes(timeline.select(*LATEST_GROUP, "at", "candidate.row"), LATEST_GROUP, "row")


def latest_intervals(versions: DataFrame, levels: int) -> DataFrame:
    """When each row of the latest-reading mart stood, from batch ``start`` to ``end``."""
    return (latest_changes(versions, levels).where(F.col("row").isNotNull())
            .select(*LATEST_GROUP, "row.*", F.col("at").alias("start"), F.col("until").alias("end")))


def city_latest_history(staged: DataFrame) -> DataFrame:
    """Every version of each city's latest reading per pollutant, with the batch times between which it stood.

    When the newest reading turns missing, the next valid one takes over,
    however old it is.
    """
    batches = LandingOrder(staged)
    stood = latest_intervals(landed_versions(staged, batches), batches.levels)
    timed = batches.time_of(batches.time_of(stood, "start", "valid_from"), "end", "valid_to")
    return timed.select(*LATEST_COLUMNS, "valid_from", "valid_to")


class LatestHistory:
    """The history of latest readings as a table that grows with the log.

    Each part of the log adds only the changes it brought, found from its own rows
    and what the touched cities held before. A version is closed by the next change
    of its group. Parts come in order of landing; one that comes again replaces itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.facts, self.latest = FactStore(spark, f"{root}/facts"), LatestStore(spark, f"{root}/latest")
        self.changes = Batches(spark, f"{root}/changes", CHANGES)

    def append(self, raw: DataFrame, part: int | None = None) -> None:
        """Add the changes of the next part of the landing log."""
        part = self.changes.next() if part is None else part
        staged = stored_staging(raw)
        batches = LandingOrder(staged)
        versions = landed_versions(staged, batches)
        versions = versions.unionByName(standing_versions(versions, self.facts, self.latest, part))
        moved = latest_changes(versions, batches.levels).where("at > 0").select(*LATEST_GROUP, "row.*", "at")
        self.changes.write(batches.time_of(moved, "at", "valid_from"), part)
        self.latest.upsert(self.facts, self.facts.merge_staged(staged, part), part)

    def read(self) -> DataFrame:
        """All versions with the times between which they stood."""
        following = Window.partitionBy(*LATEST_GROUP).orderBy("valid_from")
        return (self.changes.read().withColumn("valid_to", F.lead("valid_from").over(following))
                .where(F.col("avg_value").isNotNull()).select(*LATEST_COLUMNS, "valid_from", "valid_to"))


def band_changes(latest: DataFrame, bands: DataFrame, levels: int) -> DataFrame:
    """Moves of a city's level into another severity band, from the intervals of its latest readings.

    A city without a reading has no band (null). ``at`` is the number of the batch.
    """
    candidate = F.struct((-F.col("avg_value")).alias("order"), F.col("avg_value").alias("level"))
    levels = best_over_time(latest.select(*CITY, "start", "end", candidate.alias("candidate")), CITY, levels)
    banded = with_band(levels.select(*CITY, "at", F.col("candidate.level").alias("max_aqi")), "max_aqi", bands, "band")
    banded = banded.withColumn("band", F.when(F.col("max_aqi").isNotNull(), F.col("band")))
    return changes(banded, CITY, "band").select(*CITY, "at", F.col("previous").alias("previous_band"), "band", "max_aqi")


def daily_revisions(staged: DataFrame) -> DataFrame:
    """Each city's daily mean as known when the day ended, against the mean of all landings.

    One pass: per reading the newest version of all and the newest landed by
    the midnight (UTC) that closes its day, both combined before the shuffle.
    """
    version = F.struct("ingested_at", "record_hash", "avg_value")
    day = F.to_date("observed_at")
    in_time = F.col("ingested_at") <= F.date_add(day, 1).cast("timestamp")
    readings = (staged.where(F.col("observed_at").isNotNull()).groupBy(*READING_KEY)
                .agg(F.max(version)["avg_value"].alias("final"), F.max(F.when(in_time, version))["avg_value"].alias("early")))
    early, final = F.col("early"), F.col("final")
    groups = readings.groupBy(*CITY, "pollutant_id", day.alias("day")).agg(
        exact_mean("early").alias("early_avg"), F.count("early").alias("early_n"),
        exact_mean("final").alias("final_avg"), F.count("final").alias("final_n"),
        F.count_if(early.isNull() & final.isNotNull()).alias("n_added"),
        F.count_if(early.isNotNull() & final.isNull()).alias("n_removed"),
        F.count_if(early != final).alias("n_corrected"))
    return groups.where((F.col("early_n") > 0) | (F.col("final_n") > 0))
