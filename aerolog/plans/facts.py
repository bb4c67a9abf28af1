"""The reading fact: newest landed version of each reading, with a quality flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.operators.ranking import latest_per_key
from aerolog.plans.staging import staged_readings
from aerolog.schemas import FACT_COLUMNS, READING_KEY

# Newest landing first; the fingerprint breaks ties within one batch, which
# makes the choice total because (record_hash, ingested_at) is unique.
def version_order() -> tuple[Column, Column]:
    """Order of landed versions of one reading, the winner first."""
    return (F.col("ingested_at").desc(), F.col("record_hash").desc())


def dq_flag(value: Column) -> Column:
    """'missing' for a null value, 'invalid_negative' below zero, else 'ok'."""
    return (F.when(value.isNull(), F.lit("missing"))
            .when(value < 0, F.lit("invalid_negative"))
            .otherwise(F.lit("ok")))


def facts_from_staged(staged: DataFrame) -> DataFrame:
    """Keep the newest version of every reading that has a parsed time.

    The reading key is station, city, state, pollutant_id and observed_at
    (country is not part of it; nulls match each other). The newest landing
    wins even when its value is missing. No row is removed for its flag.
    """
    timed = staged.where(F.col("observed_at").isNotNull())
    kept = latest_per_key(timed, READING_KEY, version_order())
    return kept.withColumn("dq_flag", dq_flag(F.col("avg_value"))).select(*FACT_COLUMNS)


def reading_facts(raw: DataFrame) -> DataFrame:
    """Fact rows built from the whole raw log."""
    return facts_from_staged(staged_readings(raw))
