"""Data-quality checks and diagnostics of the raw log, staging and fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions.fingerprint import with_fingerprint
from aerolog.functions.names import normalized_name
from aerolog.operators.checks import accepted_values_failures, check_summary, not_null_failures
from aerolog.operators.ranking import nearest_rank_by_counts
from aerolog.plans.staging import staged_with_text
from aerolog.schemas import (DOCUMENTED_POLLUTANTS, DQ_FLAGS, OPTIONAL_KEYS, READING_KEY,
                             RECORD_FIELDS, RENAMED_VALUE_KEYS)

STATION_KEY = ("state", "city", "station")


# ---------------------------------------------------------------- checks

NOT_NULL_COLUMNS = ("station", "pollutant_id", "observed_at")


def quality_report(fact: DataFrame) -> DataFrame:
    """The four fact checks with their failure counts, in one pass."""
    checks = {f"not_null_{c}": F.col(c).isNull() for c in NOT_NULL_COLUMNS}
    checks["accepted_values_dq_flag"] = (F.col("dq_flag").isNotNull()
                                         & ~F.col("dq_flag").isin(*DQ_FLAGS))
    return check_summary(fact, checks)


def check_not_null(fact: DataFrame, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """Fact rows failing a not-null check, one row per row and column."""
    return not_null_failures(fact, columns, (*READING_KEY, "ingested_at"))


def check_accepted_values(df: DataFrame, column: str = "dq_flag",
                          accepted=DQ_FLAGS) -> DataFrame:
    """Values outside the accepted list with their counts; nulls pass."""
    return accepted_values_failures(df, column, accepted)


def unknown_pollutants(fact: DataFrame) -> DataFrame:
    """Pollutant ids outside the seven the feed documents (exact text)."""
    c = F.col("pollutant_id")
    return (fact.where(c.isNotNull() & ~c.isin(*DOCUMENTED_POLLUTANTS))
            .groupBy("pollutant_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("dq_flag") == "missing").alias("n_missing")))


def value_range_violations(fact: DataFrame) -> DataFrame:
    """Facts whose minimum, mean and maximum are out of order."""
    rows = fact.where(F.col("avg_value").isNotNull() & F.col("min_value").isNotNull()
                      & F.col("max_value").isNotNull())
    tags = F.array_compact(F.array(
        F.when(F.col("min_value") > F.col("avg_value"), F.lit("min_above_avg")),
        F.when(F.col("avg_value") > F.col("max_value"), F.lit("avg_above_max"))))
    return rows.select(*READING_KEY, F.explode(tags).alias("violation"),
                       "min_value", "avg_value", "max_value")


# ---------------------------------------------------------------- raw log

def verify_record_hashes(raw: DataFrame) -> DataFrame:
    """Raw rows whose stored fingerprint differs from their record's."""
    computed = with_fingerprint(raw.select("record_hash", "ingested_at", "record"),
                                out="computed_hash")
    return (computed.where(~F.col("record_hash").eqNullSafe(F.col("computed_hash")))
            .select("record_hash", "ingested_at", "computed_hash"))


_ALLOWED_KEYS = RECORD_FIELDS + RENAMED_VALUE_KEYS + OPTIONAL_KEYS
_REQUIRED_KEYS = ("country", "state", "city", "station", "pollutant_id", "last_update",
                  "avg_value")


def validate_raw_records(raw: DataFrame) -> DataFrame:
    """Every schema problem of every landed record, one row per problem."""
    rows = staged_with_text(
        raw.select("record_hash", "ingested_at", "record",
                   F.json_object_keys("record").alias("_keys")), carry=("_keys",))
    staged = rows
    keys = F.col("_keys")
    problems = [F.when(keys.isNull(), F.lit("not_object"))]
    ok = keys.isNotNull()
    for k in _REQUIRED_KEYS:
        text = F.col(f"{k}_text") if f"{k}_text" in staged.columns else F.col(k)
        problems.append(F.when(ok & text.isNull(), F.lit(f"missing_{k}")))
    problems.append(F.when(ok & F.col("last_update_text").isNotNull()
                           & F.col("observed_at").isNull(), F.lit("unparsed_time")))
    problems.append(F.when(ok & F.col("avg_value_text").isNotNull()
                           & F.col("avg_value").isNull(), F.lit("unparsed_value")))
    problems.append(F.when(ok & F.arrays_overlap(keys, F.array(*map(F.lit, RENAMED_VALUE_KEYS))),
                           F.lit("renamed_values")))
    problems.append(F.when(ok & F.exists(keys, lambda k: ~k.isin(*_ALLOWED_KEYS)),
                           F.lit("unknown_key")))
    return rows.select("record_hash", "ingested_at",
                       F.explode(F.array_compact(F.array(*problems))).alias("problem"))


def quarantine_unparsed_records(raw: DataFrame) -> DataFrame:
    """Landed records without a usable reporting time, with the reason."""
    staged = staged_with_text(raw).where(F.col("observed_at").isNull())
    text = F.col("last_update_text")
    reason = (F.when(text.isNull(), F.lit("absent")).when(text == "", F.lit("empty"))
              .otherwise(F.lit("unparsed")))
    return staged.select("record_hash", "ingested_at", text.alias("last_update"),
                         reason.alias("reason"))


_PROFILED = ("latitude", "longitude", "avg_value", "min_value", "max_value", "last_update")


def staging_parse_profile(raw: DataFrame) -> DataFrame:
    """Per typed field: records with no text, rejected text, or a parsed value."""
    staged = staged_with_text(raw)
    aggs = []
    for f in _PROFILED:
        typed = F.col("observed_at") if f == "last_update" else F.col(f)
        text = F.col(f"{f}_text")
        aggs += [F.count_if(text.isNull()).alias(f"{f}__none"),
                 F.count_if(text.isNotNull() & typed.isNull()).alias(f"{f}__rej"),
                 F.count_if(typed.isNotNull()).alias(f"{f}__ok")]
    counts = staged.agg(*aggs)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__none").alias("n_no_text"),
                 F.col(f"{f}__rej").alias("n_rejected"), F.col(f"{f}__ok").alias("n_parsed"))
        for f in _PROFILED])).alias("p")).select("p.*")


def batch_profile(raw: DataFrame) -> DataFrame:
    """Rows, unusable times, missing values and renamed fields per batch."""
    renamed = F.arrays_overlap(F.json_object_keys("record"),
                               F.array(*map(F.lit, RENAMED_VALUE_KEYS)))
    rows = staged_with_text(
        raw.select("record_hash", "ingested_at", "record", "source", renamed.alias("_renamed")),
        carry=("source", "_renamed"))
    return profile_batches(rows)


def profile_batches(rows: DataFrame) -> DataFrame:
    """Aggregate staged rows with ``source`` and ``_renamed`` into batch profiles."""
    return rows.groupBy("ingested_at").agg(
        F.when(F.min("source") == F.max("source"), F.min("source")).alias("source"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("observed_at").isNull()).alias("n_null_time"),
        F.count_if(F.col("avg_value").isNull()).alias("n_null_value"),
        F.count_if(F.coalesce(F.col("_renamed"), F.lit(False))).alias("n_renamed"))


def payload_key_drift(raw: DataFrame) -> DataFrame:
    """Share of records carrying each top-level key, per landing day (UTC)."""
    # Every record also counts under the null key, which makes the day's total.
    keys = F.array_append(F.coalesce(F.array_distinct(F.json_object_keys("record")), F.array().cast("array<string>")),
                          F.lit(None).cast("string"))
    counted = (raw.select(F.to_date("ingested_at").alias("day"), F.explode(keys).alias("key_name"))
               .groupBy("day", "key_name").agg(F.count(F.lit(1)).alias("n_records")))
    total = F.max(F.when(F.col("key_name").isNull(), F.col("n_records"))).over(Window.partitionBy("day"))
    return (counted.withColumn("share", (F.col("n_records") / total).cast("double"))
            .where(F.col("key_name").isNotNull()))


def approx_busiest_stations(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k stations (promoted city and station) with the most landed rows.

    Counts are exact: a partial aggregation per station, then a distributed
    top-k; exact counts are within any error bound.
    """
    counted = raw.groupBy("city", "station").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counted.orderBy(F.col("approx_rows").desc(), F.col("city").asc_nulls_first(),
                           F.col("station").asc_nulls_first()).limit(k)


# ---------------------------------------------------------------- staging

def same_batch_conflicts(staged: DataFrame) -> DataFrame:
    """Readings landed in several versions within one batch."""
    timed = staged.where(F.col("observed_at").isNotNull())
    per_value = (timed.groupBy(*READING_KEY, "ingested_at", "avg_value")
                 .agg(F.count(F.lit(1)).alias("_n"), F.max("record_hash").alias("_h")))
    out = (per_value.groupBy(*READING_KEY, "ingested_at")
           .agg(F.sum("_n").cast("bigint").alias("n_versions"),
                F.count(F.lit(1)).alias("n_values"), F.max("_h").alias("kept_hash")))
    return out.where(F.col("n_versions") >= 2)


def shared_hash_corrections(staged: DataFrame) -> DataFrame:
    """Fingerprints shared by versions with different values.

    Counting per (fingerprint, value) first keeps a hot fingerprint (a stuck
    station re-landed for hours) to a handful of rows before the final group.
    """
    per_value = (staged.groupBy("record_hash", "avg_value")
                 .agg(F.count(F.lit(1)).alias("_n"), F.min("ingested_at").alias("_lo"),
                      F.max("ingested_at").alias("_hi")))
    out = (per_value.groupBy("record_hash")
           .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_values"),
                F.min("_lo").alias("first_ingested"), F.max("_hi").alias("last_ingested")))
    return out.where(F.col("n_values") > 1)


def regressed_readings(staged: DataFrame) -> DataFrame:
    """Facts kept as missing although an earlier version had a value.

    One aggregation per reading key gives both the winning version and the
    newest version with a value; no join is needed.
    """
    timed = staged.where(F.col("observed_at").isNotNull())
    version = F.struct("ingested_at", "record_hash")
    per_key = timed.groupBy(*READING_KEY).agg(
        F.max(F.struct(version.alias("v"), F.col("avg_value").alias("a"))).alias("_kept"),
        F.max(F.when(F.col("avg_value").isNotNull(),
                     F.struct(version.alias("v"), F.col("avg_value").alias("a"))))
        .alias("_valid"))
    return (per_key.where(F.col("_kept.a").isNull() & F.col("_valid").isNotNull())
            .select(*READING_KEY, F.col("_valid.a").alias("last_valid_value"),
                    F.col("_valid.v.ingested_at").alias("last_valid_ingested_at")))


def arrival_delay_profile(staged: DataFrame, late_minutes: int = 360) -> DataFrame:
    """How long readings take from their reporting time to their first landing.

    The reporting time is read as UTC. The lower median is exact (nearest
    rank at one half) and computed over per-delay counts.
    """
    timed = staged.where(F.col("observed_at").isNotNull())
    first = timed.groupBy(*READING_KEY).agg(F.min("ingested_at").alias("_first"))
    seconds = (F.unix_seconds(F.col("_first"))
               - F.unix_seconds(F.col("observed_at").cast("timestamp")))
    delays = first.select("state", "city", F.floor(seconds / 60).cast("bigint").alias("delay"))
    out = nearest_rank_by_counts(delays, ("state", "city"), "delay", {"median_delay": 0.5},
                                 extra_aggs=(F.max("delay").alias("max_delay"),
                                             F.sum(F.when(F.col("delay") > late_minutes,
                                                          F.col("_c")).otherwise(0))
                                             .cast("bigint").alias("n_late")))
    return out.select("state", "city", F.col("n_obs").alias("n_readings"),
                      F.col("median_delay").cast("bigint").alias("median_delay"),
                      "max_delay", "n_late")


# ---------------------------------------------------------------- fact

def station_position_changes(fact: DataFrame) -> DataFrame:
    """Stations reported at more than one position, with each position's use."""
    pos = (fact.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .groupBy(*STATION_KEY, "latitude", "longitude")
           .agg(F.min("observed_at").alias("first_observed"),
                F.max("observed_at").alias("last_observed"),
                F.count(F.lit(1)).alias("n_readings")))
    n_pos = F.count(F.lit(1)).over(Window.partitionBy(*STATION_KEY))
    return pos.withColumn("_k", n_pos).where(F.col("_k") >= 2).drop("_k")


def station_completeness(fact: DataFrame) -> DataFrame:
    """Share of the day's 24 hours each station delivered per pollutant."""
    hours = (fact.groupBy(*STATION_KEY, "pollutant_id", F.to_date("observed_at").alias("day"),
                          F.date_trunc("hour", "observed_at").alias("_h"))
             .agg(F.max((F.col("dq_flag") == "ok").cast("int")).alias("_ok")))
    out = (hours.groupBy(*STATION_KEY, "pollutant_id", "day")
           .agg(F.count(F.lit(1)).alias("n_hours"),
                F.sum("_ok").cast("bigint").alias("n_valid_hours")))
    return out.withColumn("completeness", (F.col("n_hours") / F.lit(24)).cast("double"))


def station_activity(fact: DataFrame) -> DataFrame:
    """Readings, valid readings, pollutants, days and time range per station."""
    return fact.groupBy(*STATION_KEY).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("dq_flag") == "ok").alias("n_ok"),
        F.count_distinct("pollutant_id").alias("n_pollutants"),
        F.count_distinct(F.to_date("observed_at")).alias("n_days"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"))


def stale_stations(fact: DataFrame, hours: int = 24) -> DataFrame:
    """Stations whose newest reading lags the newest overall by over ``hours``."""
    last = fact.groupBy(*STATION_KEY).agg(F.max("observed_at").alias("last_observed"))
    # The newest reading overall is one value, taken from the same rows per station.
    newest = last.agg(F.max("last_observed").alias("_newest"))
    lag = (F.unix_seconds(F.col("_newest").cast("timestamp"))
           - F.unix_seconds(F.col("last_observed").cast("timestamp")))
    out = last.crossJoin(F.broadcast(newest)).select("*", lag.alias("_lag"))
    return (out.where(F.col("_lag") > hours * 3600)
            .select(*STATION_KEY, "last_observed",
                    F.floor(F.col("_lag") / 3600).cast("bigint").alias("hours_behind")))


SERIES_KEY = ("station", "city", "state", "pollutant_id")


def reporting_gaps(fact: DataFrame, hours: float = 3) -> DataFrame:
    """Consecutive readings of a series further apart than ``hours``."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("observed_at")
    nxt = F.lead("observed_at").over(w)
    pairs = fact.select(*SERIES_KEY, F.col("observed_at").alias("gap_start"),
                        nxt.alias("gap_end"))
    secs = (F.unix_seconds(F.col("gap_end").cast("timestamp"))
            - F.unix_seconds(F.col("gap_start").cast("timestamp")))
    return (pairs.where(F.col("gap_end").isNotNull() & (secs > hours * 3600))
            .select(*SERIES_KEY, "gap_start", "gap_end", (secs / 3600.0).alias("gap_hours")))


def exceedance_episodes(fact: DataFrame, pollutant: str = "PM2.5",
                        threshold: float = 60) -> DataFrame:
    """Runs of consecutive hourly readings above a threshold at each station.

    Only readings above the threshold are ranked, per station and offset within
    the hour. In an unbroken run the hour grows with the rank, so their
    difference names the run; any missing, low or valueless hour changes it.
    """
    key = ("station", "city", "state")
    seconds = F.unix_seconds(F.col("observed_at").cast("timestamp"))
    hot = fact.where((F.col("pollutant_id") == F.lit(pollutant)) & (F.col("avg_value") > F.lit(threshold))).select(
        *key, "observed_at", "avg_value", (seconds % 3600).alias("_offset"), F.floor(seconds / 3600).alias("_hour"))
    rank = F.dense_rank().over(Window.partitionBy(*key, "_offset").orderBy("_hour"))
    return (hot.withColumn("_run", F.col("_hour") - rank).groupBy(*key, "_offset", "_run")
            .agg(F.min("observed_at").alias("episode_start"),
                 F.max("observed_at").alias("episode_end"),
                 F.count(F.lit(1)).alias("n_hours"), F.max("avg_value").alias("peak"))
            .drop("_offset", "_run"))


def city_name_variants(fact: DataFrame) -> DataFrame:
    """City names that differ only in letter case or outer white space."""
    per_text = (fact.where(F.col("city").isNotNull())
                .groupBy(normalized_name(F.col("city")).alias("normalized"), F.col("city").alias("variant"))
                .agg(F.count(F.lit(1)).alias("n_rows")))
    n_var = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return per_text.withColumn("_k", n_var).where(F.col("_k") >= 2).drop("_k")
