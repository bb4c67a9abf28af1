"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables (``raw_observations``, ``api_pages``,
``severity_bands``, ``dashboard_filters``) and returns its result as a
DataFrame. Jobs whose purpose is to publish a table write it to a fresh
folder under the session's checkpoint root and return the stored rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aerolog.plans import dashboards as dash
from aerolog.plans import diagnostics as diag
from aerolog.plans import marts
from aerolog.plans.facts import facts_from_staged
from aerolog.plans.staging import extract_fields, staged_readings as stage
from aerolog.session import work_dir
from aerolog.tables import read_table
from aerolog.warehouse import Warehouse


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_observations")


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage(_raw(spark, folder))


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return facts_from_staged(_staged(spark, folder))


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return marts.city_latest(_fact(spark, folder))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return marts.city_daily(_fact(spark, folder))


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return Warehouse(spark, work_dir(spark, name)).overwrite(df, name)


# ------------------------------------------------------------ core models

def staged_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record typed: text fields, decimals, reporting time."""
    return _staged(spark, folder)


def reading_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Newest landed version of each timed reading, flagged; published."""
    return _publish(spark, _fact(spark, folder), "fct_air_quality")


def city_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean, nearest-rank p95 and count per city and pollutant; published."""
    return _publish(spark, _daily(spark, folder), "fct_city_daily")


def city_daily_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The daily city statistics as a plan, without publishing."""
    return _daily(spark, folder)


def city_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Newest reading with a value per city and pollutant; published."""
    return _publish(spark, _latest(spark, folder), "fct_city_latest")


def pollutant_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pollutants of the fact; published."""
    return _publish(spark, marts.pollutant_dimension(_fact(spark, folder)), "dim_pollutant")


def json_extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven feed fields of every landed record as exact text."""
    return extract_fields(_raw(spark, folder))


def _distinct_texts(spark: SparkSession, folder: str, fields) -> DataFrame:
    from pyspark.sql import functions as F
    texts = extract_fields(_raw(spark, folder), fields=tuple(fields))
    col = F.explode(F.array(*[F.col(f) for f in fields])).alias("text")
    return texts.select(col).where(F.col("text").isNotNull()).distinct()


def safe_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct coordinate or value text with its two guarded casts."""
    from pyspark.sql import functions as F

    from aerolog.functions.values import safe_decimal as cast
    texts = _distinct_texts(spark, folder,
                            ("latitude", "longitude", "avg_value", "min_value", "max_value"))
    return texts.select("text", cast(F.col("text"), 12, 4).alias("as_12_4"),
                        cast(F.col("text"), 10, 6).alias("as_10_6"))


def multi_format_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reporting-time text with its parsed time."""
    from pyspark.sql import functions as F

    from aerolog.functions.values import feed_timestamp
    texts = _distinct_texts(spark, folder, ("last_update",))
    return texts.select("text", feed_timestamp(F.col("text")).alias("observed_at"))


# ------------------------------------------------------------ checks

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four fact checks and whether each passes."""
    return diag.quality_report(_fact(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with a null station, pollutant or time."""
    return diag.check_not_null(_fact(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Quality flags outside the accepted list, with counts."""
    return diag.check_accepted_values(_fact(spark, folder))


def unknown_pollutants(spark: SparkSession, folder: str) -> DataFrame:
    """Pollutant ids the feed does not document."""
    return diag.unknown_pollutants(_fact(spark, folder))


def value_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with minimum, mean and maximum out of order."""
    return diag.value_range_violations(_fact(spark, folder))


def validate_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Schema problems of every landed record; published as a table."""
    return _publish(spark, diag.validate_raw_records(_raw(spark, folder)), "raw_validation")


def verify_record_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows whose fingerprint does not match their record."""
    return diag.verify_record_hashes(_raw(spark, folder))


def quarantine_unparsed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records without a usable reporting time; published as a table."""
    return _publish(spark, diag.quarantine_unparsed_records(_raw(spark, folder)),
                    "quarantine_unparsed")


def staging_parse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed field: no text, rejected text, parsed value."""
    return diag.staging_parse_profile(_raw(spark, folder))


def batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile of every landing batch."""
    return diag.batch_profile(_raw(spark, folder))


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of the records per landing day."""
    return diag.payload_key_drift(_raw(spark, folder))


def approx_busiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty stations with the most landed rows."""
    return diag.approx_busiest_stations(_raw(spark, folder))


def same_batch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings landed in more than one version within a batch."""
    return diag.same_batch_conflicts(_staged(spark, folder))


def shared_hash_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints shared by versions with different values."""
    return diag.shared_hash_corrections(_staged(spark, folder))


def regressed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Facts kept as missing although an earlier version had a value."""
    return diag.regressed_readings(_staged(spark, folder))


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from reporting time to first landing, per city."""
    return diag.arrival_delay_profile(_staged(spark, folder))


def station_position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stations reported at more than one position."""
    return diag.station_position_changes(_fact(spark, folder))


def station_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly coverage of each station, pollutant and day."""
    return diag.station_completeness(_fact(spark, folder))


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting summary of each station."""
    return diag.station_activity(_fact(spark, folder))


def stale_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations lagging the newest reading by over a day."""
    return diag.stale_stations(_fact(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of over three hours in each station's series."""
    return diag.reporting_gaps(_fact(spark, folder))


def exceedance_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of hourly PM2.5 readings above 60 per station."""
    return diag.exceedance_episodes(_fact(spark, folder))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """City names differing only in case or outer white space."""
    return diag.city_name_variants(_fact(spark, folder))


# ------------------------------------------------------------ dashboards

def city_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average current level per city."""
    return dash.city_average(_latest(spark, folder))


def city_maximum(spark: SparkSession, folder: str) -> DataFrame:
    """Highest latest reading per city."""
    return dash.city_maximum(_latest(spark, folder))


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Cities per severity band of their current level."""
    return dash.severity_distribution(dash.city_maximum(_latest(spark, folder)),
                                      read_table(spark, folder, "severity_bands"))


def city_map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Current level per city at the mean station position."""
    fact = _fact(spark, folder)
    return dash.city_map_points(dash.city_maximum(marts.city_latest(fact)), fact)


def pollutant_trend(spark: SparkSession, folder: str) -> DataFrame:
    """National daily mean per pollutant."""
    return dash.pollutant_trend(_fact(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities with the highest average current level."""
    return dash.top_cities(dash.city_average(_latest(spark, folder)))


def dashboard_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Daily city statistics selected by each saved dashboard view."""
    return dash.dashboard_filter(_daily(spark, folder),
                                 read_table(spark, folder, "dashboard_filters"))


def state_city_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per pollutant at national, state and city level."""
    return dash.state_city_drilldown(_fact(spark, folder))


def dominant_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """The pollutant with the highest daily mean per city and day."""
    return dash.dominant_pollutant(_daily(spark, folder))


def city_pollutant_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of each documented pollutant per city, side by side."""
    return dash.city_pollutant_pivot(_latest(spark, folder))


def national_daily_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-rank p50 and p95 per pollutant and day, nationwide."""
    return dash.national_daily_p95(_fact(spark, folder))


def band_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per city, pollutant, day and severity band."""
    return dash.band_readings(_fact(spark, folder), read_table(spark, folder, "severity_bands"))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean level per city, pollutant and hour of day."""
    return dash.hourly_profile(_fact(spark, folder))


def daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of each daily mean."""
    return dash.daily_change(_daily(spark, folder))


def city_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing mean per city and pollutant."""
    return dash.city_rolling_mean(_fact(spark, folder))


# ------------------------------------------------------------ pages and landing

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def unnest_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record element of every successful page."""
    from aerolog.sources.pages import unnest_page_records as unnest
    return unnest(_pages(spark, folder))


def paged_page_scan(spark: SparkSession, folder: str, max_pages: int | None = None) -> DataFrame:
    """Records read by paging through each poll until an empty page.

    The polls that failed are published beside them as the table failed_polls
    of a fresh work folder, whose place is logged.
    """
    from aerolog.sources.pages import paged_records
    records, polls = paged_records(_pages(spark, folder), max_pages)
    reports = Warehouse(spark, work_dir(spark, "paged-scan"))
    failed = reports.overwrite(polls.where("failed").select("poll_id"), "failed_polls")
    logging.getLogger(__name__).info("%d failed polls listed in %s", failed.count(), reports.path("failed_polls"))
    return records


def failed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Polls whose scan reached an error page."""
    from aerolog.sources.pages import paged_records
    _, polls = paged_records(_pages(spark, folder))
    return polls.where("failed").select("poll_id")


def filtered_poll_scan(spark: SparkSession, folder: str, filters: dict | None = None) -> DataFrame:
    """Scanned records equal to given field values (default: the state most records name)."""
    from pyspark.sql import functions as F

    from aerolog.functions.json_fields import field_text, parse_record
    from aerolog.sources.pages import paged_records, record_matches
    records, _ = paged_records(_pages(spark, folder))
    if not filters:
        top = (records.select(field_text(parse_record("record"), "state").alias("s"))
               .where(F.col("s").isNotNull()).groupBy("s").count()
               .orderBy(F.desc("count"), "s").first())
        filters = {"state": top["s"]} if top else {"state": ""}
    return records.where(record_matches(F.col("record"), filters))


def record_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Landing fingerprint of every record element of every successful page."""
    from aerolog.functions.fingerprint import with_fingerprint
    from aerolog.sources.pages import unnest_page_records as unnest
    return with_fingerprint(unnest(_pages(spark, folder))).select(
        "page_id", "position", "record_hash")


def records_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows packed back into JSON payload text."""
    from aerolog.functions.payload import staged_payload
    return staged_payload(_staged(spark, folder))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of all polls that landing would append."""
    from aerolog.plans.landing import insert_if_absent as plan
    return plan(_pages(spark, folder), _raw(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: records fetched, rows landing would insert, failure."""
    from aerolog.plans.landing import ingest_counts as plan
    return plan(_pages(spark, folder), _raw(spark, folder))


def newest_poll(pages: DataFrame) -> int | None:
    """The newest poll id in a page table (one scalar aggregate)."""
    from pyspark.sql import functions as F
    return pages.agg(F.max("poll_id")).first()[0]


def _log(spark: SparkSession, folder: str):
    from aerolog.tables import RawLog, table_path
    return RawLog(spark, [table_path(folder, "raw_observations")], work_dir(spark, "raw-log"))


def land_poll_pages(spark: SparkSession, folder: str, poll_id: int | None = None,
                    batch_time=None) -> DataFrame:
    """Land one poll (default: the newest) into a raw log built on the given one.

    The log's history is the input table, read in place; appended rows go to
    a fresh folder. Returns the appended rows; a failed poll appends nothing.
    """
    from aerolog.plans.landing import PollFailed
    from aerolog.plans.refresh import land
    from aerolog.schemas import RAW
    pages = _pages(spark, folder)
    poll_id = newest_poll(pages) if poll_id is None else poll_id
    log = _log(spark, folder)
    try:
        land(pages, log, poll_id, batch_time)
    except PollFailed:
        return spark.createDataFrame([], RAW)
    appended = log.appended()
    return appended if appended is not None else spark.createDataFrame([], RAW)


def export_marts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the fact and marts and export them as CSV when every check passes."""
    from aerolog.plans.diagnostics import quality_report as report_of
    from aerolog.plans.refresh import build_marts, export_marts
    root = work_dir(spark, "marts")
    tables = build_marts(_raw(spark, folder), Warehouse(spark, root))
    report = report_of(tables["fct_air_quality"])
    return export_marts(spark, tables, report, f"{root}/exports")


def refresh_marts(spark: SparkSession, folder: str, poll_id: int | None = None,
                  batch_time=None) -> DataFrame:
    """Land the newest poll, rebuild every mart, check and export; table sizes after.

    The exit status of the command-line form follows the checks; this form
    returns the table sizes either way.
    """
    from aerolog.plans.refresh import refresh_marts as refresh
    pages = _pages(spark, folder)
    poll_id = newest_poll(pages) if poll_id is None else poll_id
    root = work_dir(spark, "refresh")
    result = refresh(spark, pages, _log(spark, folder), Warehouse(spark, root),
                     f"{root}/exports", poll_id, batch_time)
    return result.counts


# ------------------------------------------------------------ incremental

def _split(spark: SparkSession, folder: str):
    from aerolog.plans.incremental import busiest_batch, split_at_batch
    raw = _raw(spark, folder)
    batch_time = busiest_batch(raw)
    before, batch = split_at_batch(raw, batch_time)
    return before, batch


def merge_batch_into_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact built from the log before the busiest batch, then that batch merged in.

    The result equals the fact of every row up to and including the batch.
    """
    from aerolog.plans.incremental import FactStore
    before, batch = _split(spark, folder)
    store = FactStore(spark, work_dir(spark, "fact-store") + "/fct_air_quality")
    store.merge(before)
    store.merge(batch)
    return store.read()


def city_daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Daily table of the log before the busiest batch, upserted with that batch."""
    from aerolog.plans.incremental import DailyStore, FactStore
    before, batch = _split(spark, folder)
    root = work_dir(spark, "daily-store")
    facts = FactStore(spark, root + "/fct_air_quality")
    daily = DailyStore(spark, root + "/fct_city_daily")
    daily.upsert(facts.merge(before))
    return daily.upsert(facts.merge(batch))


# ------------------------------------------------------------ streams

def _stream_root(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)


def stream_reading_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact kept current from the landing log read as a stream."""
    from aerolog.streaming.streams import maintain_facts, raw_stream
    from aerolog.tables import table_path
    root = _stream_root(spark, "stream-facts")
    maintain_facts(spark, raw_stream(spark, table_path(folder, "raw_observations")),
                   root + "/fct_air_quality", root + "/_checkpoint")
    from aerolog.plans.incremental import FactStore
    return FactStore(spark, root + "/fct_air_quality").read()


def stream_city_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily city statistics kept current from the streamed landing log."""
    from aerolog.plans.incremental import DailyStore
    from aerolog.streaming.streams import maintain_facts, raw_stream
    from aerolog.tables import table_path
    root = _stream_root(spark, "stream-daily")
    maintain_facts(spark, raw_stream(spark, table_path(folder, "raw_observations")),
                   root + "/fct_air_quality", root + "/_checkpoint",
                   daily_path=root + "/fct_city_daily")
    return DailyStore(spark, root + "/fct_city_daily").read()


def stream_city_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest city readings kept current from the streamed landing log."""
    from aerolog.plans.incremental import LatestStore
    from aerolog.streaming.streams import maintain_facts, raw_stream
    from aerolog.tables import table_path
    root = _stream_root(spark, "stream-latest")
    maintain_facts(spark, raw_stream(spark, table_path(folder, "raw_observations")),
                   root + "/fct_air_quality", root + "/_checkpoint",
                   latest_path=root + "/fct_city_latest")
    return LatestStore(spark, root + "/fct_city_latest").read()


def stream_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile of each landing batch, emitted as batches stream in."""
    from aerolog.streaming.streams import profile_stream, raw_stream
    from aerolog.tables import table_path
    root = _stream_root(spark, "stream-profile")
    profile_stream(spark, raw_stream(spark, table_path(folder, "raw_observations")),
                   root + "/batch_profile", root + "/_checkpoint")
    return spark.read.parquet(root + "/batch_profile").drop("micro_batch")


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended by landing every poll of the streamed page responses."""
    from aerolog.schemas import RAW
    from aerolog.streaming.streams import landing_stream, pages_stream
    from aerolog.tables import table_path
    root = _stream_root(spark, "stream-landing")
    log = _log(spark, folder)
    landing_stream(spark, pages_stream(spark, table_path(folder, "api_pages")), log,
                   root + "/pending_pages", root + "/_checkpoint")
    appended = log.appended()
    return appended if appended is not None else spark.createDataFrame([], RAW)


# ------------------------------------------------------------ approximate and modelling

def approx_city_daily_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based daily p95 per city and pollutant."""
    from aerolog.plans.robust import approx_city_daily_p95 as plan
    return plan(_fact(spark, folder))


def approx_distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of reporting stations per state."""
    from aerolog.plans.robust import approx_distinct_stations as plan
    return plan(_fact(spark, folder))


def iterative_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Daily city mean after iterative three-sigma trimming."""
    from aerolog.plans.robust import iterative_outlier_trim as plan
    return plan(_fact(spark, folder))


def city_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cities clustered by pollutant mix and daily cycle."""
    from aerolog.plans.analytics import city_profile_clusters as plan
    return plan(_fact(spark, folder))


def daily_mean_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day mean forecast per city and pollutant."""
    from aerolog.plans.analytics import daily_mean_forecast as plan
    return plan(_fact(spark, folder))


def missing_value_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates for readings flagged missing."""
    from aerolog.plans.analytics import missing_value_imputation as plan
    return plan(reading_facts(spark, folder))


def reading_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each reading is for its station, hour and city."""
    from aerolog.plans.analytics import reading_anomaly_scores as plan
    return plan(_fact(spark, folder))


def poll_page_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: pages, error pages, short pages and records repeated in the poll."""
    from aerolog.plans.landing import poll_page_anomalies as plan
    return plan(_pages(spark, folder))


# ------------------------------------------------------------ history and upkeep

def city_latest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each city's latest readings, with the batch times between which it stood; published."""
    from aerolog.plans.history import city_latest_history as plan
    return _publish(spark, plan(_staged(spark, folder)), "city_latest_history")


def appended_latest_history(spark: SparkSession, folder: str) -> DataFrame:
    """The same history kept as a growing table: built before the busiest batch, then added to from there on."""
    from aerolog.plans.history import LatestHistory
    from aerolog.plans.incremental import busiest_batch
    raw = _raw(spark, folder)
    since = busiest_batch(raw)
    history = LatestHistory(spark, work_dir(spark, "latest-history"))
    history.append(raw.where(raw["ingested_at"] < since))
    history.append(raw.where(raw["ingested_at"] >= since))
    return history.read()


def daily_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How late and corrected readings changed each daily mean after the day."""
    from aerolog.plans.history import daily_revisions as plan
    return plan(_staged(spark, folder))


def stream_severity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of each city's level into another severity band, from the streamed landing log."""
    from aerolog.streaming.streams import raw_stream, severity_alerts
    from aerolog.tables import table_path
    root = _stream_root(spark, "stream-alerts")
    return severity_alerts(spark, raw_stream(spark, table_path(folder, "raw_observations")),
                           read_table(spark, folder, "severity_bands"), root, f"{root}/_checkpoint")


def recover_renamed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Facts that gain a value read under its other field name.

    The repaired fact table and the daily and latest marts over it are published.
    """
    from aerolog.plans.upkeep import repaired_facts
    tables = Warehouse(spark, work_dir(spark, "repaired"))
    repaired = tables.overwrite(repaired_facts(_raw(spark, folder)), "repaired_readings")
    fact = tables.overwrite(repaired.drop("recovered"), "fct_air_quality")
    tables.overwrite(marts.city_daily(fact), "fct_city_daily")
    tables.overwrite(marts.city_latest(fact), "fct_city_latest")
    return repaired.where("recovered").drop("recovered")


def compact_landing_log(spark: SparkSession, folder: str) -> DataFrame:
    """The landing log without repeated landings between a record's first and last; published.

    The numbers of rows kept and dropped are logged.
    """
    from aerolog.plans.upkeep import compact_log
    raw = read_table(spark, folder, "raw_observations")
    kept = _publish(spark, compact_log(raw), "compacted_log")
    n_kept = kept.count()
    logging.getLogger(__name__).info("%d rows kept, %d dropped", n_kept, raw.count() - n_kept)
    return kept


# ------------------------------------------------------------ stations and pollutants

def nearby_station_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How far each station reads above or below those within 10 km."""
    from aerolog.plans.neighbours import nearby_station_bias as plan
    return plan(reading_facts(spark, folder))


def pollutant_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Which pollutants rise and fall together in each city."""
    from aerolog.plans.neighbours import pollutant_correlation as plan
    return plan(_fact(spark, folder))


def regional_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of high readings that spread over neighbouring stations and successive hours."""
    from aerolog.plans.regions import regional_episodes as plan
    return plan(reading_facts(spark, folder), read_table(spark, folder, "severity_bands"))


def daily_pollution_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated level per pollutant and day on a regular grid around the stations."""
    from aerolog.plans.regions import daily_pollution_grid as plan
    return plan(reading_facts(spark, folder))


def city_trend_test(spark: SparkSession, folder: str) -> DataFrame:
    """In which cities pollution rises or falls, with the significance."""
    from aerolog.plans.regions import city_trend_test as plan
    return plan(_fact(spark, folder))


# ------------------------------------------------------------ corrections

def replay_quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Facts won back from records whose time is readable in another form.

    The fact table with them, its marts and the remaining quarantine are published.
    """
    from aerolog.plans.corrections import replay_quarantined
    return replay_quarantined(_raw(spark, folder), Warehouse(spark, work_dir(spark, "replayed")))


def retract_source(spark: SparkSession, folder: str, source: str = "aq-feed-mirror") -> DataFrame:
    """Facts that came from a withdrawn source, with the versions that take over.

    The log without the source, its withdrawn rows, the facts and marts are published.
    """
    from aerolog.plans.corrections import retract_source as retract
    return retract(_raw(spark, folder), source, Warehouse(spark, work_dir(spark, "retracted")))


def harmonise_names(spark: SparkSession, folder: str) -> DataFrame:
    """All facts with one spelling for every place, station and pollutant; published with the marts."""
    from aerolog.plans.corrections import harmonise_names as harmonise
    return harmonise(_raw(spark, folder), Warehouse(spark, work_dir(spark, "harmonised")))
