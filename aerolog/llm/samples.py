"""Bounded training samples and scoring of whole texts in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from aerolog.llm.textbytes import blocks

# Rows held out from every model: a fixed quarter of all ids.
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: str) -> Column:
    """True for the quarter of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, *, doc_id: str, text: str,
                   per_label: int, label_bytes: int) -> tuple[list[bytes], list]:
    """Up to ``per_label`` labelled texts of each label, outside the held-out fold.

    Each label's ids are thinned to about three times as many by their hash,
    then ranked; the chosen ones (at most ``per_label`` times the number of
    labels) are sent to the scan of the texts. An id gives one text to each of
    its labels, the least where it is repeated. Texts are whole, whatever their
    length: where a label's chosen ones exceed ``label_bytes`` its longest are
    left out, but never the last one.
    """
    ids = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull() & ~held_out(doc_id)).select(
        F.col(doc_id).alias("_id"), F.col(label).alias("_label")).distinct()
    # One row per label, so small whatever the number of ids.
    share = ids.groupBy("_label").agg((F.lit(3.0 * per_label) / F.count("*")).alias("_share"))
    thinned = ids.join(F.broadcast(share), "_label").where(
        F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < F.col("_share") * (1 << 30))
    order = Window.partitionBy("_label").orderBy(F.crc32(F.col("_id").cast("string").cast("binary")), "_id")
    chosen = (thinned.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label)
              .select("_id", "_label"))
    texts = (documents.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
             .join(F.broadcast(chosen), "_id").groupBy("_id", "_label").agg(F.min("_text").alias("_text"))
             .withColumn("_size", F.octet_length("_text")))
    shortest = Window.partitionBy("_label").orderBy("_size", "_id")
    rows = (texts.withColumn("_total", F.sum("_size").over(shortest.rowsBetween(Window.unboundedPreceding, 0)))
            .where((F.col("_total") <= label_bytes) | (F.col("_total") == F.col("_size")))
            .select("_id", "_label", "_text").toPandas().sort_values(["_id", "_label"]))
    return [t.encode() for t in rows["_text"]], rows["_label"].tolist()


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one byte buffer with offsets."""
    return np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)


def score_texts(documents: DataFrame, text: str, names: str, score: Callable) -> DataFrame:
    """Append the columns ``names`` (a schema string) that ``score(bytes, offsets)`` returns per document.

    The other columns pass through unchanged.
    """
    at = documents.columns.index(text)

    def run(batches):
        for batch in batches:
            for row, to, data, offsets in blocks(batch.column(at)):
                part = batch.slice(row, to - row)
                new = [pa.array(c) for c in score(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *new], names=[*part.schema.names, *(n.split()[0] for n in names.split(","))])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{kept}, {names}")
