"""Packing typed readings back into JSON payload text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.schemas import STAGED_COLUMNS

PAYLOAD_COLUMNS = tuple(c for c in STAGED_COLUMNS if c not in ("record_hash", "ingested_at"))


def staged_payload(staged: DataFrame) -> DataFrame:
    """One JSON object per staged row, keys in staged order, nulls kept.

    Text stays unescaped beyond JSON's rules (non-ASCII written as itself),
    the reporting time is written as 'yyyy-MM-dd HH:mm:ss' and decimals as
    numbers with their full scale.
    """
    fields = [F.date_format("observed_at", "yyyy-MM-dd HH:mm:ss").alias("observed_at")
              if c == "observed_at" else F.col(c) for c in PAYLOAD_COLUMNS]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return staged.select("record_hash", "ingested_at", payload.alias("payload"))
