"""Typing landed records: field extraction, guarded casts, time parsing.

Staging is a narrow, shuffle-free projection over the raw log. Each record is
parsed once into a VARIANT and every field is read from that value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.functions.json_fields import field_text, has_padded_number, parse_record, with_sent_zeros
from aerolog.functions.values import feed_timestamp, safe_coordinate, safe_value
from aerolog.operators.fence import fence
from aerolog.schemas import RECORD_FIELDS


# Fields whose text is only ever cast to a number or a time downstream.
_NUMERIC_FIELDS = ("latitude", "longitude", "avg_value", "min_value", "max_value", "last_update")


def extract_fields(raw: DataFrame, keep: tuple[str, ...] = ("record_hash", "ingested_at"),
                   fields: tuple[str, ...] = RECORD_FIELDS, exact: bool = True) -> DataFrame:
    """The feed fields of every landed record as text, one row per raw row.

    Each record is parsed once into a VARIANT behind a fence: later filters
    and unused fields cost a cheap read of the parsed value (or nothing), never
    a second parse. With ``exact=False`` the numeric fields may render an
    unquoted integral decimal without its fraction (``12`` for ``12.0``);
    their value is the same.
    """
    if not exact:
        return fence(raw.select(*keep, parse_record("record").alias("_v"))).select(*keep, *[
            field_text(F.col("_v"), k, exact=k not in _NUMERIC_FIELDS).alias(k) for k in fields])
    padded = F.when(has_padded_number(F.col("record")), F.col("record"))
    texts = fence(raw.select(*keep, parse_record("record").alias("_v"), padded.alias("_padded")))
    return texts.select(*keep, *[
        F.when(F.col("_padded").isNull(), field_text(F.col("_v"), k))
        .otherwise(with_sent_zeros(field_text(F.col("_v"), k), k, F.col("_padded"))).alias(k) for k in fields])


_TYPED_TEXT_FIELDS = ("latitude", "longitude", "last_update", "avg_value", "min_value", "max_value")


def typed_from_text(text: DataFrame, keep_text: bool = False, carry: tuple = ()) -> DataFrame:
    """Apply the staging casts to extracted field texts.

    With ``keep_text`` the source texts of the typed fields are kept as
    ``<field>_text`` columns, for profiling and validation.
    """
    extra = [F.col(k).alias(f"{k}_text") for k in _TYPED_TEXT_FIELDS] if keep_text else []
    return text.select(
        "ingested_at", "record_hash", "country", "state", "city", "station", "pollutant_id",
        safe_coordinate(F.col("latitude")).alias("latitude"),
        safe_coordinate(F.col("longitude")).alias("longitude"),
        feed_timestamp(F.col("last_update")).alias("observed_at"),
        safe_value(F.col("avg_value")).alias("avg_value"),
        safe_value(F.col("min_value")).alias("min_value"),
        safe_value(F.col("max_value")).alias("max_value"),
        *extra, *carry,
    )


def staged_readings(raw: DataFrame) -> DataFrame:
    """Type every landed record; no row is dropped.

    Text fields are kept exactly as sent; coordinates become decimal(10,6) and
    values decimal(12,4) when their text is a plain decimal; the reporting time
    is read in year-first or day-first form, with no zone.
    """
    return typed_from_text(extract_fields(raw, exact=False))


def staged_with_text(raw: DataFrame, carry: tuple = ()) -> DataFrame:
    """Staged columns plus the source texts of the typed fields (``<field>_text``).

    ``carry`` names further columns of ``raw`` to pass through unchanged.
    """
    keep = ("record_hash", "ingested_at", *carry)
    return typed_from_text(extract_fields(raw, keep=keep, exact=False),
                           keep_text=True, carry=carry)
