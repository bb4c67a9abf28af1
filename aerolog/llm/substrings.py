"""Removing long passages that an earlier document already has.

Seeds are winnowed anchors: of every run of consecutive k-word hashes the
smallest is kept, so equal windows have equal anchors. The windows around one
anchor form a block. Blocks whose anchor stands in several documents are
compared whole first, which settles copies at once; only the earliest copy of
each differing block is then extended window by window, to both sides of its
anchor. Matching windows that touch make up a maximal repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.sieve import mark_possible
from aerolog.llm.textbytes import NOT_SPACE, SYMBOLS, Spans, blocks, smallest_in_windows, split_words
from aerolog.session import checkpoint_root

MIN_WORDS = 50
# Shorter anchors would take common phrases for seeds, longer ones would be more numerous.
ANCHOR_WORDS = 14


def _word_spans(data, offsets):
    words = split_words(data, offsets, NOT_SPACE)
    return words, Spans(Spans(SYMBOLS[data]).hash(words.start, words.end))


def _anchored_blocks(min_words: int):
    """Task body: (doc_id, text_key, text) in, one row per anchor and the windows it owns out."""
    def run(batches):
        for batch in batches:
            for row, to, data, offsets in blocks(batch.column(2)):
                words, spans = _word_spans(data, offsets)
                total = len(words.start)
                doc_end = np.repeat(words.first[1:], np.diff(words.first))
                window = np.flatnonzero(np.arange(total) + min_words <= doc_end)
                if not len(window):
                    continue
                grams = spans.hash(np.arange(total - ANCHOR_WORDS + 1), np.arange(ANCHOR_WORDS, total + 1))
                owner = smallest_in_windows(grams, min_words - ANCHOR_WORDS + 1)[window]
                head = np.flatnonzero(np.r_[True, np.diff(owner) != 0])
                count = np.diff(np.r_[head, len(owner)])
                start = window[head]
                doc = np.searchsorted(words.first, start, "right") - 1
                rows = pa.array(row + doc)
                yield pa.RecordBatch.from_arrays([
                    pa.array(grams[owner[head]].view(np.int64)),
                    pa.array(spans.hash(start, start + count - 1 + min_words).view(np.int64)),
                    batch.column(0).take(rows), batch.column(1).take(rows),
                    pa.array((start - words.first[doc]).astype(np.int32)), pa.array(count.astype(np.int32)),
                ], names=["anchor", "block", "doc_id", "text_key", "start", "windows"])

    return run


def _flat_spans(column: pa.Array, row: int, to: int):
    """Lists of (start, windows) of some rows as flat arrays: row, start, windows."""
    part = column.slice(row, to - row)
    counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = part.flatten()
    return (np.repeat(np.arange(to - row), counts), flat.field(0).to_numpy(zero_copy_only=False).astype(np.int64),
            flat.field(1).to_numpy(zero_copy_only=False).astype(np.int64))


def _single_windows(min_words: int):
    """Task body: (doc_id, text_key, text, spans) in, one row per window of the spans out."""
    def run(batches):
        for batch in batches:
            for row, to, data, offsets in blocks(batch.column(2)):
                words, spans = _word_spans(data, offsets)
                doc, start, count = _flat_spans(batch.column(3), row, to)
                doc, start = np.repeat(doc, count), np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                at = words.first[doc] + start
                rows = pa.array(row + doc)
                yield pa.RecordBatch.from_arrays([
                    pa.array(spans.hash(at, at + min_words).view(np.int64)), batch.column(0).take(rows),
                    batch.column(1).take(rows), pa.array(start.astype(np.int32))],
                    names=["window", "doc_id", "text_key", "start"])

    return run


def _without_spans(min_words: int):
    """Task body: (doc_id, text, spans) in, the words outside all spans out."""
    def run(batches):
        for batch in batches:
            for row, to, data, offsets in blocks(batch.column(1)):
                words = split_words(data, offsets, NOT_SPACE)
                total, n_words = len(words.start), np.diff(words.first)
                doc, start, count = _flat_spans(batch.column(2), row, to)
                at = words.first[doc] + start
                depth = np.bincount(at, minlength=total + 1) - np.bincount(at + count - 1 + min_words, minlength=total + 1)
                kept = np.flatnonzero(np.cumsum(depth)[:total] == 0)
                first = np.searchsorted(kept, words.first)
                # Each kept word takes one separator along, but for the last of its document.
                length = words.end[kept] - words.start[kept] + 1
                length[first[1:][np.diff(first) > 0] - 1] -= 1
                ends = np.r_[0, np.cumsum(length)]
                source = np.repeat(words.start[kept] - ends[:-1], length) + np.arange(ends[-1])
                out = np.append(data, np.uint8(32))[source]
                gaps = ends[1:] - 1
                gaps = np.delete(gaps, first[1:][np.diff(first) > 0] - 1)
                out[gaps] = 32
                texts = pa.Array.from_buffers(pa.string(), to - row, [
                    None, pa.py_buffer(ends[first].astype(np.int32).tobytes()), pa.py_buffer(out.tobytes())])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, to - row), texts, pa.array(n_words.astype(np.int64)),
                    pa.array(n_words - np.diff(first))], names=["doc_id", "text", "n_words", "n_removed"])

    return run


def remove_repeated_passages(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """Drop every word inside a passage of ``min_words`` or more that a smaller doc_id has as well.

    Words are runs of anything but ASCII white space and compare exactly. The
    input alone decides: a passage counts even where an earlier document loses
    it too. Texts that are null or shorter than ``min_words`` lose nothing.
    Rows without a doc_id neither lose words nor take any from others. Repeated
    rows are each returned, repeats inside one document stay.

    Returns doc_id, text (kept words joined by one space), n_words, n_removed.
    """
    if min_words <= ANCHOR_WORDS:
        raise ValueError(f"min_words must be above {ANCHOR_WORDS}")
    checkpoint_root(documents.sparkSession)
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"),
                                 F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    named = documents.where("doc_id is not null and text is not null")
    anchored = named.mapInArrow(_anchored_blocks(min_words), "anchor bigint, block bigint, doc_id bigint, "
                                "text_key bigint, start int, windows int").checkpoint()
    several = (F.min("doc_id") < F.max("doc_id")).alias("several")
    shared = anchored.groupBy("anchor").agg(several).where("several").select("anchor")
    seeded = anchored.join(shared, "anchor").checkpoint()
    earliest = seeded.groupBy("anchor", "block").agg(F.min("doc_id").alias("earliest")).checkpoint()
    differing = earliest.groupBy("anchor").agg((F.count("*") > 1).alias("differs"))
    span = F.struct("start", "windows")
    key = ["doc_id", "text_key"]
    # Per document: spans an earlier one has whole, and spans to compare window by window.
    judged = (seeded.join(earliest.join(differing, "anchor"), ["anchor", "block"])
              .where("earliest < doc_id or differs").groupBy(*key)
              .agg(F.collect_list(F.when(F.col("earliest") < F.col("doc_id"), span)).alias("whole"),
                   F.collect_list(F.when(F.col("earliest") == F.col("doc_id"), span)).alias("open")).checkpoint())
    opened = judged.where("size(open) > 0").select(*key, F.col("open").alias("spans"))
    single = (mark_possible(named, opened, "text_key", "possible").where("possible").join(opened, key)
              .select(*key, "text", "spans")
              .mapInArrow(_single_windows(min_words), "window bigint, doc_id bigint, text_key bigint, start int")
              .checkpoint())
    first = single.groupBy("window").agg(F.min("doc_id").alias("earliest"), several).where("several")
    found = single.join(first, "window").where("earliest < doc_id").groupBy(*key).agg(
        F.collect_list(F.struct("start", F.lit(1).alias("windows"))).alias("single"))
    spans = judged.join(found, key, "left").select(
        *key, F.concat("whole", F.coalesce("single", F.array().cast("array<struct<start:int,windows:int>>"))).alias("spans"))
    marked = mark_possible(documents, judged, "text_key", "possible")
    untouched = marked.where("not possible").select("doc_id", "text", F.lit(None).alias("spans"))
    return (marked.where("possible").join(spans, key, "left").select("doc_id", "text", "spans").union(untouched)
            .mapInArrow(_without_spans(min_words), "doc_id bigint, text string, n_words bigint, n_removed bigint"))
