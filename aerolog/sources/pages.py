"""Feed page responses: unnesting records and paging through polls.

Stored page responses (one row per HTTP request) are turned into record rows
on the executors. Page bodies are split by a small Python helper that
re-encodes each element of ``records`` exactly as the landing log stores
records (key order kept, ``", "``/``": "`` separators, non-ASCII unescaped,
floats in shortest form). JVM JSON writers print small floats as ``1.0E-4``,
which the staging guard would then reject, so they are not used for this.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.functions.json_fields import field_variant, parse_record
from aerolog.session import checkpoint_root

# The page helper runs in Python workers; ship this module's code with the
# task so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_STATE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("records", T.ArrayType(T.StringType())),
])

# kind: 'records' (a JSON object whose records array is non-empty), 'end'
# (a JSON object with records absent, null or empty), 'invalid' (not a JSON
# object), 'null' (no body).


def _split_body(body) -> tuple:
    if body is None:
        return ("null", None)
    try:
        doc = json.loads(body)
    except ValueError:
        return ("invalid", None)
    if not isinstance(doc, dict):
        return ("invalid", None)
    records = doc.get("records")
    if not isinstance(records, list) or not records:
        return ("end", None)
    return ("records", [json.dumps(r, ensure_ascii=False) for r in records])


@F.udf(PAGE_STATE, useArrow=False)
def split_page_body(body):
    """Classify a page body and return its record elements as JSON text.

    Bodies are long, and Arrow batches hold thousands of rows, so pages go to
    the workers in the small groups of a plain function instead.
    """
    return _split_body(body)


def page_states(pages: DataFrame) -> DataFrame:
    """Pages with their parsed state: ``kind`` and ``records`` (element texts)."""
    return pages.withColumn("_page", split_page_body(F.col("body"))).select(
        "*", F.col("_page.kind").alias("kind"), F.col("_page.records").alias("records")
    ).drop("_page")


def unnest_page_records(pages: DataFrame) -> DataFrame:
    """One row per element of each successful page's records array."""
    ok = page_states(pages.where(F.col("http_status") == 200).select("page_id", "body"))
    return ok.select("page_id", F.posexplode("records").alias("position", "record")).select(
        "page_id", F.col("position").cast("int").alias("position"), "record")


def split_pages(pages: DataFrame) -> DataFrame:
    """Pages with their state in place of their body, stored so that each body is split only once."""
    checkpoint_root(pages.sparkSession)
    return page_states(pages).drop("body").checkpoint()


def paged_records(pages: DataFrame, max_pages: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The records and polls of ``scan_polls`` straight from page responses."""
    return scan_polls(split_pages(pages.select("page_id", "poll_id", "request_offset", "http_status", "body", "fetched_at")),
                      max_pages)


def scan_polls(states: DataFrame, max_pages: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan each poll's pages in offset order until the first empty page.

    A page is read when no earlier page of its poll ended the scan and fewer
    than ``max_pages`` non-empty pages came before it (``max_pages=0`` reads
    nothing). A read page that is an error (status other than 200, or a body
    that is not a JSON object) fails its poll, which then contributes no rows.
    Polls are independent: the scan is a window per poll over its pages,
    never a loop on the driver.

    Returns ``(records, polls)``: record rows (poll_id, page_id, position, seq,
    record) and one row per poll with ``failed``, ``fetched``, the first
    response time and ``ended`` (an ending page, empty or error, was read).
    """
    # The order of pages is settled on their kinds and sizes alone; their
    # records stay where they were split and are only looked up by page.
    is_error = (F.col("http_status") != 200) | F.col("kind").isin("invalid", "null")
    outline = states.select("page_id", "poll_id", "request_offset", "fetched_at", is_error.alias("_error"),
                            (~is_error & (F.col("kind") == "end")).alias("_end"),
                            F.coalesce(F.size("records"), F.lit(0)).alias("_size"))
    w = (Window.partitionBy("poll_id").orderBy("request_offset", "page_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    stops = F.col("_error") | F.col("_end")
    open_still = ~F.coalesce(F.max(stops).over(w), F.lit(False))
    full_before = F.coalesce(F.sum((~stops).cast("int")).over(w), F.lit(0))
    budget_ok = F.lit(True) if max_pages is None else (full_before < F.lit(max_pages))
    outline = outline.withColumn("_read", open_still & budget_ok)
    read = F.col("_read")
    polls = outline.groupBy("poll_id").agg(
        F.max(read & F.col("_error")).alias("failed"),
        F.sum(F.when(read & ~stops, F.col("_size")).otherwise(0)).cast("bigint").alias("_n"),
        F.min("fetched_at").alias("first_fetched_at"), F.max(read & stops).alias("ended"))
    polls = polls.select("poll_id", "failed", F.when(F.col("failed"), 0).otherwise(F.col("_n")).cast("bigint").alias("fetched"),
                         "first_fetched_at", "ended")
    failed = F.max(read & F.col("_error")).over(Window.partitionBy("poll_id"))
    good = outline.withColumn("_failed", failed).where(read & ~stops & ~F.col("_failed")).select("page_id")
    records = states.join(good, "page_id", "left_semi").select(
        "poll_id", "page_id", "request_offset", F.posexplode("records").alias("position", "record"))
    records = records.select(
        "poll_id", "page_id", F.col("position").cast("int").alias("position"),
        (F.col("request_offset") + F.col("position")).cast("bigint").alias("seq"), "record")
    return records, polls


def record_matches(record: Column, filters: dict) -> Column:
    """True when the record holds a string value equal to every filter value."""
    v = parse_record(record)
    cond = F.lit(True)
    for key, value in filters.items():
        fv = field_variant(v, key)
        is_string = F.schema_of_variant(fv) == "STRING"
        cond = cond & F.coalesce(is_string & (F.try_variant_get(fv, "$", "string") == F.lit(value)),
                                 F.lit(False))
    return cond
