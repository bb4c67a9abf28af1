"""Finding benchmark passages in training documents by winnowed fingerprints.

Of every run of consecutive k-word hashes the smallest is kept as a
fingerprint. Both sides keep the same one for the same words, so each shared
span of ``window`` words shares at least one fingerprint. Documents probe a
bitmap of fixed size first; the few survivors are joined with the benchmark's
fingerprints and each hit is extended word by word in both directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.textbytes import ALNUM, LOWER_SYMBOLS, U64, Spans, blocks, mix, smallest_in_windows, split_words
from aerolog.session import checkpoint_root

WINDOW = 10
# The bitmap's size is fixed (2 MiB): a larger benchmark only lets more
# fingerprints through to the join, it never changes what is sent out.
BITMAP_BITS = 1 << 24

SEED = "struct<fingerprint:bigint,pos:int,size:int,context:array<bigint>>"
_ARROW_SEED = pa.struct([("fingerprint", pa.int64()), ("pos", pa.int32()), ("size", pa.int32()),
                         ("context", pa.list_(pa.int64()))])


def _salted(hashes: np.ndarray, size: int) -> np.ndarray:
    return mix(hashes + U64(size) * U64(0x9E3779B97F4A7C15))


def _probe(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for shift in (0, 32):
        bit = (hashes >> U64(shift)) & U64(BITMAP_BITS - 1)
        found &= (bitmap[(bit >> U64(6)).astype(np.int64)] >> (bit & U64(63))) & U64(1) != 0
    return found


def _seeds(data, offsets, window: int, bitmap, lengths, outside: int):
    """Fingerprints of a run of documents: (words per document, document, pos, size, hash, context)."""
    words = split_words(data, offsets, ALNUM)
    n_words = np.diff(words.first)
    hashes = Spans(LOWER_SYMBOLS[data]).hash(words.start, words.end)
    spans, total = Spans(hashes), len(hashes)
    doc_end = np.repeat(words.first[1:], n_words)
    k = window // 2 + 1
    side = window - k
    found = []
    grams = spans.hash(np.arange(max(0, total - k + 1)), np.arange(k, max(k, total + 1)))
    starts = np.flatnonzero(np.arange(total) + window <= doc_end)
    if len(starts):
        kept = smallest_in_windows(grams, window - k + 1)[starts]
        kept = kept[np.r_[True, np.diff(kept) != 0]]
        found.append((kept, k, _salted(grams[kept], 0)))
    if bitmap is None:  # the benchmark's own side: an item below the window counts as one window
        short = np.flatnonzero((n_words > 0) & (n_words < window))
        for size in np.unique(n_words[short]):
            at = words.first[:-1][short[n_words[short] == size]]
            found.append((at, int(size), _salted(spans.hash(at, at + size), int(size))))
    for size in lengths:
        at = np.flatnonzero(np.arange(total) + size <= doc_end)
        found.append((at, size, _salted(spans.hash(at, at + size), size)))
    if bitmap is not None:
        found = [(at[keep], size, h[keep]) for at, size, h in found for keep in [_probe(bitmap, h)]]
    if not found:
        return n_words, *(np.zeros(0, np.int64) for _ in range(4)), np.zeros((0, 2 * side), np.int64)
    at = np.concatenate([x[0] for x in found])
    size = np.concatenate([np.full(len(x[0]), x[1]) for x in found])
    fingerprint = np.concatenate([x[2] for x in found]).view(np.int64)
    doc = np.searchsorted(words.first, at, "right") - 1
    # Neighbouring words, nearest first: `side` to the left, then `side` to the right.
    near = np.concatenate([at[:, None] - 1 - np.arange(side), (at + size)[:, None] + np.arange(side)], axis=1)
    inside = (near >= words.first[doc][:, None]) & (near < words.first[doc + 1][:, None])
    context = np.where(inside, hashes.view(np.int64)[np.where(inside, near, 0)] if total else 0, outside)
    order = np.argsort(doc, kind="stable")
    return n_words, doc[order], (at - words.first[doc])[order], size[order], fingerprint[order], context[order]


def _with_seeds(df: DataFrame, key: str, text: str, window: int, bitmap=None, lengths=(), outside=0) -> DataFrame:
    """Per row: its key, number of words and seeds."""
    def run(batches):
        for batch in batches:
            for row, to, data, offsets in blocks(batch.column(1)):
                n_words, doc, pos, size, fingerprint, context = _seeds(data, offsets, window, bitmap, lengths, outside)
                width = context.shape[1]
                seeds = pa.StructArray.from_arrays(
                    [pa.array(fingerprint), pa.array(pos.astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.ListArray.from_arrays(np.arange(len(doc) + 1, dtype=np.int32) * width,
                                              pa.array(context.reshape(-1)))], fields=list(_ARROW_SEED))
                ends = np.searchsorted(doc, np.arange(to - row + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, to - row), pa.array(n_words.astype(np.int64)),
                     pa.ListArray.from_arrays(ends, seeds)], names=["key", "n_words", "seeds"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, n_words bigint, seeds array<{SEED}>")


def _bitmap(fingerprints: DataFrame) -> np.ndarray:
    """The fixed-size bitmap of the benchmark's fingerprints: at most one row per 64 bits is gathered."""
    bit = F.explode(F.array(*[F.shiftrightunsigned("fingerprint", s).bitwiseAND(BITMAP_BITS - 1) for s in (0, 32)]))
    words = (fingerprints.select(bit.alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).toPandas())
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(U64)


def _run_length(side: list[tuple[Column, Column]]) -> Column:
    """How many neighbours agree before the first that doesn't."""
    out = F.lit(0)
    for mine, theirs in reversed(side):
        out = F.when(mine == theirs, out + 1).otherwise(0)
    return out


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id",
                            text: str = "text", item_id: str = "item_id", item_text: str = "text",
                            window: int = WINDOW) -> DataFrame:
    """Per document row: how many of its words lie in passages of the benchmark, and which items.

    A passage is ``window`` consecutive words of an item, or all words of an
    item that has fewer. Words are runs of ASCII letters and digits and of
    non-ASCII characters; A-Z compares as a-z.

    Returns doc_id, n_words, n_hit, spans (array of word intervals [start,
    end), as extended, possibly overlapping) and items (sorted distinct
    non-null item ids as text). Null or empty texts have no words; items
    without words match nothing; an item whose id is null still marks words;
    repeated rows are each judged; other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    side = window - (window // 2 + 1)
    seeds = F.explode("seeds").alias("s")
    items = (_with_seeds(benchmark, item_id, item_text, window, outside=1)
             .select(F.col("key").alias("item"), "n_words", seeds).select("item", "n_words", "s.*").checkpoint())
    lengths = sorted(r.size for r in items.where(F.col("n_words") < window).select("size").distinct().collect())
    rows = (_with_seeds(documents, doc_id, text, window, _bitmap(items), lengths, outside=0)
            .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    mine = rows.select("row", seeds).select("row", "s.*").alias("d")
    theirs = items.drop("pos").alias("b")
    near = [(F.col("d.context")[i], F.col("b.context")[i]) for i in range(2 * side)]
    whole = F.col("b.n_words") < window
    left = F.when(whole, 0).otherwise(_run_length(near[:side]))
    right = F.when(whole, 0).otherwise(_run_length(near[side:]))
    hits = (mine.join(theirs, (F.col("d.fingerprint") == F.col("b.fingerprint")) & (F.col("d.size") == F.col("b.size")))
            .select("row", "item", whole.alias("whole"), F.col("d.size").alias("size"),
                    (F.col("d.pos") - left).alias("start"), (F.col("d.pos") + F.col("d.size") + right).alias("end"))
            .where(F.col("whole") | (F.col("end") - F.col("start") >= window)))
    found = hits.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    # Spans are sorted, so words already counted end at the furthest reach so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, x: F.struct((a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], a["reach"]))).alias("n"),
                              F.greatest(a["reach"], x["end"]).alias("reach")))["n"]
    return (rows.join(found, "row", "left")
            .select(F.col("key").alias(doc_id), "n_words",
                    F.coalesce(covered.cast("long"), F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
