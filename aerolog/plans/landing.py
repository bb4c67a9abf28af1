"""Landing feed polls into the append-only raw log.

A landed row is keyed by (record_hash, ingested_at). Within a batch the first
arrival of a key wins and keys already in the log are skipped: an anti join
against the log's rows of that batch time only. The fingerprint alone never
excludes a row, so a correction landed at another time is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions.fingerprint import with_fingerprint
from aerolog.functions.json_fields import field_text, parse_record
from aerolog.sources.pages import paged_records, scan_polls, split_pages

DEFAULT_SOURCE = "aq-open-feed"


class PollFailed(RuntimeError):
    """A poll reached an error page; nothing of it may be landed."""


def batch_time_of(first_fetched_at):
    """Default batch time of a poll: its first response, truncated to seconds."""
    return F.date_trunc("second", first_fetched_at)


def with_landing_columns(records: DataFrame) -> DataFrame:
    """Add fingerprint and promoted city and station to record rows."""
    v = parse_record(F.col("record"))
    promoted = records.select("*", v.alias("_v")).select(
        *records.columns,
        field_text(F.col("_v"), "city").alias("city"),
        field_text(F.col("_v"), "station").alias("station"))
    return with_fingerprint(promoted)


def first_arrivals(candidates: DataFrame, order=("poll_id", "seq"),
                   within: tuple = ()) -> DataFrame:
    """Keep the first candidate of every (record_hash, ingested_at) key.

    ``within`` adds columns that split the candidates into independent sets
    (for example ``poll_id`` when each poll is judged on its own).
    """
    w = Window.partitionBy(*within, "record_hash", "ingested_at").orderBy(*order)
    return (candidates.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def absent_from(candidates: DataFrame, raw: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Candidates whose key is not in the raw log yet.

    Only log rows landed between the first and the last of the candidates'
    batch times can collide; that range reaches the Parquet scan before the
    anti join. ``batches`` may hold those times (``ingested_at``) where they
    are known without computing the candidates; rows landed at other times in
    between are then dropped before their keys are shuffled.
    """
    first, last = (candidates if batches is None else batches).agg(F.min("ingested_at"), F.max("ingested_at")).first()
    keys = raw.select("record_hash", "ingested_at").where(F.col("ingested_at").between(F.lit(first), F.lit(last)))
    if batches is not None:
        keys = keys.join(batches.select("ingested_at").distinct(), "ingested_at", "left_semi")
    return candidates.join(keys, ["record_hash", "ingested_at"], "left_anti")


def poll_batches(polls: DataFrame) -> DataFrame:
    """Each poll's default batch time."""
    return polls.select("poll_id", batch_time_of(F.col("first_fetched_at")).alias("ingested_at"))


def poll_candidates(pages: DataFrame, max_pages: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Every scanned record of every poll with its default batch time.

    Returns (candidates, polls); candidates carry poll_id, seq, ingested_at,
    record_hash, record, city, station.
    """
    records, polls = paged_records(pages, max_pages)
    cands = with_landing_columns(records.join(poll_batches(polls), "poll_id"))
    return cands, polls


def insert_if_absent(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Candidates of all polls that would be appended, first arrival winning."""
    cands, polls = poll_candidates(pages)
    kept = absent_from(first_arrivals(cands), raw, poll_batches(polls))
    return kept.select("poll_id", "seq", "ingested_at", "record_hash", "record")


def ingest_counts(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per poll: records fetched and rows landing would insert (polls independent)."""
    cands, polls = poll_candidates(pages)
    ok = cands.join(polls.where(~F.col("failed")).select("poll_id"), "poll_id", "left_semi")
    per_poll = first_arrivals(ok, order=("seq",), within=("poll_id",))
    inserted = (absent_from(per_poll, raw, poll_batches(polls)).groupBy("poll_id")
                .agg(F.count(F.lit(1)).alias("inserted")))
    all_polls = pages.select(F.col("poll_id").alias("_poll")).distinct().withColumnRenamed("_poll", "poll_id")
    return (all_polls.join(polls, "poll_id", "left").join(inserted, "poll_id", "left")
            .select("poll_id",
                    F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
                    F.when(F.coalesce("failed", F.lit(False)), F.lit(0))
                    .otherwise(F.coalesce("inserted", F.lit(0))).cast("bigint").alias("inserted"),
                    F.coalesce("failed", F.lit(False)).alias("failed")))


def poll_rows(pages: DataFrame, poll_id: int, batch_time=None,
              source: str = DEFAULT_SOURCE) -> tuple[DataFrame, bool, int]:
    """The landing rows of one poll before the key check.

    Returns (rows, failed, fetched). ``failed`` and ``fetched`` come from one
    small aggregate over the poll's pages. The rows of a successful poll are
    checkpointed (one poll is bounded by its pages), so the page split and
    the fingerprints are computed once however often the rows are used.
    """
    one = pages.where(F.col("poll_id") == F.lit(poll_id))
    records, polls = paged_records(one)
    info = polls.first()
    if info is None:
        empty = with_landing_columns(records.limit(0).withColumn(
            "ingested_at", F.lit(None).cast("timestamp")))
        return empty.withColumn("source", F.lit(source)), False, 0
    failed, fetched = bool(info["failed"]), int(info["fetched"])
    bt = F.lit(batch_time).cast("timestamp") if batch_time is not None \
        else batch_time_of(F.lit(info["first_fetched_at"]).cast("timestamp"))
    rows = with_landing_columns(records.withColumn("ingested_at", bt))
    rows = rows.withColumn("source", F.lit(source))
    if not failed:
        rows = rows.checkpoint()
    return rows, failed, fetched


def poll_page_anomalies(pages: DataFrame) -> DataFrame:
    """Per poll, how the feed paged: errors, short pages and repeated records.

    ``n_short_pages`` counts non-empty pages with fewer records than the
    request limit that are followed by a non-empty page (the scan does not
    stop at them, but the feed skipped rows there). ``n_repeated_records``
    counts scanned records that repeat an earlier record of the same poll.
    """
    states = split_pages(pages.select("page_id", "poll_id", "request_offset", "request_limit",
                                      "http_status", "body", "fetched_at"))
    n_rec = F.coalesce(F.size("records"), F.lit(0))
    w = Window.partitionBy("poll_id").orderBy("request_offset", "page_id")
    per_page = states.select("poll_id", "http_status", "request_limit", n_rec.alias("_n"),
                             F.lead(n_rec).over(w).alias("_next"))
    short = (F.col("_n") > 0) & (F.col("_n") < F.col("request_limit")) & (F.col("_next") > 0)
    page_stats = per_page.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("http_status") != 200).alias("n_error_pages"),
        F.count_if(short).alias("n_short_pages"))
    records, polls = scan_polls(states)
    repeats = (records.groupBy("poll_id", "record").agg(F.count(F.lit(1)).alias("_c"))
               .groupBy("poll_id").agg(F.sum("_c").alias("n_records"),
                                       F.sum(F.col("_c") - 1).alias("n_repeated_records")))
    out = page_stats.join(polls.select("poll_id", "failed"), "poll_id", "left") \
        .join(repeats, "poll_id", "left")
    return out.select("poll_id", "n_pages", "n_error_pages", "n_short_pages",
                      F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                      F.coalesce("n_repeated_records", F.lit(0)).cast("bigint")
                      .alias("n_repeated_records"),
                      F.coalesce("failed", F.lit(False)).alias("failed"))
