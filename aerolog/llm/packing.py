"""Packing documents into padded batches with the least padding.

A histogram of all lengths decides where buckets end: dynamic programming over
it finds the boundaries for which padding every piece to its bucket's end
wastes the fewest tokens. Inside a bucket, batches take as many pieces as the
token budget allows.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from aerolog.session import checkpoint_root

MAX_TOKENS = 2048
BATCH_TOKENS = 32_768
BUCKETS = 8
VOCABULARY = "byte_bpe_50k.tiktoken"
# Pieces numbered together; each such part ends with at most one batch that isn't full.
PART_PIECES = 20_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict[int, tiktoken.Encoding] = {}


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, made once in each Python worker."""
    key = hash(ranks)
    if key not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=_SPLIT, special_tokens={},
                                            mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
    return _encodings[key]


def count_tokens(documents: DataFrame, vocabulary: str, *, doc_id: str, text: str) -> DataFrame:
    """Columns doc_id and n_tokens; null texts have none. The rank file is read once and sent along."""
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def run(batches):
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            counts = [len(encode(t.as_py())) if t.is_valid else 0 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_tokens"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint")


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """The bucket ends (largest length in each) that minimise total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.r_[0, np.cumsum([histogram[n] for n in lengths.tolist()])]
    # cost[j]: fewest padded tokens to hold the first j lengths; the lengths' own tokens are the same for any choice.
    cost = np.r_[0, np.full(len(lengths), np.inf)]
    choices = []
    for _ in range(min(buckets, len(lengths))):
        new, choice = cost.copy(), np.full(len(cost), -1)
        for j in range(1, len(cost)):
            each = cost[:j] + lengths[j - 1] * (counts[j] - counts[:j])
            i = int(each.argmin())
            if each[i] < new[j]:
                new[j], choice[j] = each[i], i
        cost = new
        choices.append(choice)
    ends, at = [], len(lengths)
    for choice in reversed(choices):
        if at and choice[at] >= 0:
            ends.append(int(lengths[at - 1]))
            at = int(choice[at])
    return ends[::-1]


def pack_documents(documents: DataFrame, *, vocabulary: str | None = None, doc_id: str = "doc_id",
                   text: str = "text", max_tokens: int = MAX_TOKENS, batch_tokens: int = BATCH_TOKENS,
                   buckets: int = BUCKETS) -> DataFrame:
    """Assign every token of every document to a padded batch.

    Documents above ``max_tokens`` are cut into pieces of that length and a
    rest. ``vocabulary`` is a tiktoken rank file, by default the byte-level one
    in the folder that TOKENIZER_DIR names. A batch has pieces of one bucket,
    each padded to bucket_tokens, and at most ``batch_tokens`` in all.

    Returns doc_id, piece (from 0), first_token, n_tokens, bucket_tokens and
    batch_id. Texts that are null or empty have one piece of 0 tokens and no
    bucket or batch. Repeated rows and rows without an id are packed like any
    other; other columns are ignored.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold a piece of max_tokens")
    checkpoint_root(documents.sparkSession)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = count_tokens(documents, vocabulary, doc_id=doc_id, text=text).checkpoint()
    pieces = (counted.withColumn("row", F.monotonically_increasing_id())
              .select("doc_id", "row", F.col("n_tokens").alias("total"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
                          F.lit(0), F.ceil(F.col("n_tokens") / max_tokens) - 1))).alias("piece"))
              .withColumn("first_token", F.col("piece") * max_tokens)
              .withColumn("n_tokens", F.least(F.lit(max_tokens), F.col("total") - F.col("first_token"))))
    # At most max_tokens rows, whatever the number of documents.
    histogram = {r.n_tokens: r["count"] for r in pieces.groupBy("n_tokens").count().collect() if r.n_tokens}
    ends = best_boundaries(histogram, buckets)
    bucket, parts = F.lit(None).cast("long"), F.lit(1)
    for end, below in reversed(list(zip(ends, [0, *ends], strict=False))):
        members = sum(n for length, n in histogram.items() if below < length <= end)
        inside = F.col("n_tokens").between(1, end)
        bucket = F.when(inside, F.lit(end).cast("long")).otherwise(bucket)
        parts = F.when(inside, F.lit(-(-members // PART_PIECES))).otherwise(parts)
    order = F.xxhash64("row", "piece")
    placed = pieces.withColumn("bucket_tokens", bucket).withColumn("part", F.pmod(order, parts))
    filled = placed.where("bucket_tokens is not null").withColumn(
        "place", F.row_number().over(Window.partitionBy("bucket_tokens", "part").orderBy(order, "row", "piece")) - 1)
    batch = F.concat_ws("-", "bucket_tokens", "part",
                        F.floor(F.col("place") / F.floor(F.lit(batch_tokens) / F.col("bucket_tokens"))))
    columns = ["doc_id", "piece", "first_token", "n_tokens", "bucket_tokens"]
    return filled.select(*columns, batch.alias("batch_id")).unionByName(
        placed.where("bucket_tokens is null").select(*columns, F.lit(None).cast("string").alias("batch_id")))
