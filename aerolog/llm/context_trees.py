"""Scoring texts with a byte-level language model: context-tree weighting over the whole corpus.

A byte is predicted bit by bit. Each bit has a Krichevsky-Trofimov estimate in
every context, from the empty one to the ``DEPTH`` bytes before it, and the
estimates of all depths are mixed by how well each explained the texts learnt
from. Every distinct byte with its context is therefore counted and scored
once, and a text's score is the sum over its bytes.

All counts cover all texts to learn from. Scores of the most used byte strings
are sent to the tasks, a bounded number of them; the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.textbytes import LOWER, LOWER_SYMBOLS, NOT_SPACE, Spans, blocks, split_words
from aerolog.session import checkpoint_root

U64 = np.uint64
# A byte with its context is one number: the nearest byte on top, the predicted one last.
DEPTH = 5
SPACE = 0x20
# Trees are grown apart from each other below contexts of this length, of which there are at most 65,536.
SPLIT_DEPTH = 2
# Distinct byte strings per task that grows trees, and entries of each kind sent to all tasks.
TREE_ROWS = 1 << 20
FREQUENT = 1 << 20
TALLY_ROWS = 1 << 20
PART_BYTES = 1 << 19


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by eight where it is accurate."""
    shift = np.log(x)
    for i in range(1, 8):
        shift = shift + np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with so many zeros and ones by Krichevsky and Trofimov."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


class Nodes:
    """The contexts of one depth for one bit of the byte: counts, evidence, and the share of their own estimate."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None):
        self.keys, where = np.unique(keys, return_inverse=True)
        self.zeros, self.ones = np.bincount(where, zeros), np.bincount(where, ones)
        own = log_estimate(self.zeros, self.ones)
        if below is None:
            self.evidence, self.share = own, np.ones(len(own))
        else:
            self.evidence = np.logaddexp(own, np.bincount(where, below)) - np.log(2)
            self.share = np.exp(own - np.log(2) - self.evidence)

    def shorter(self, depth: int) -> Nodes:
        """The contexts of ``depth`` that these extend."""
        return Nodes(self.keys & _context(depth), self.zeros, self.ones, self.evidence)


def _context(depth: int) -> np.uint64:
    return U64(((1 << 8 * depth) - 1) << (64 - 8 * depth) | 0xFF)


def _before(bit: int) -> np.uint64:
    """Everything known before a bit of the byte is predicted."""
    return U64((1 << 64) - (1 << (8 - bit)))


def grow(strings: np.ndarray, counts: np.ndarray) -> list[list[Nodes]]:
    """For each of the eight bits, the contexts from the longest up to ``SPLIT_DEPTH``."""
    seen = counts > 0
    strings, counts = strings[seen], counts[seen]
    trees = []
    for bit in range(8):
        one = (strings >> U64(7 - bit) & U64(1)).astype(np.float64)
        levels = [Nodes(strings & _before(bit), counts * (1 - one), counts * one)]
        for depth in range(DEPTH - 1, SPLIT_DEPTH - 1, -1):
            levels.append(levels[-1].shorter(depth))
        trees.append(levels)
    return trees


def log_probability(strings: np.ndarray, trees: list[list[Nodes]]) -> np.ndarray:
    """Log10 probability of each string's last byte after the others.

    Where a longer context was never seen, the estimate of the longest seen one stands.
    """
    total = np.zeros(len(strings))
    for bit, levels in enumerate(trees):
        one = (strings >> U64(7 - bit) & U64(1)).astype(bool)
        chance, reached = np.full(len(strings), 0.5), np.zeros(len(strings), bool)
        for depth, nodes in zip(range(DEPTH, -1, -1), levels):
            if not len(nodes.keys):
                continue
            keys = strings & _before(bit) & _context(depth)
            at = np.minimum(np.searchsorted(nodes.keys, keys), len(nodes.keys) - 1)
            seen = nodes.keys[at] == keys
            count = np.where(one, nodes.ones[at], nodes.zeros[at])
            own = (count + 0.5) / (nodes.zeros[at] + nodes.ones[at] + 1)
            mixed = np.where(reached, own * nodes.share[at] + chance * (1 - nodes.share[at]), own)
            chance = np.where(seen, mixed, chance)
            reached |= seen
        total += np.log10(chance)
    return total


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case with one space after each word and one more at the end, and where each one ends.

    ``DEPTH`` spaces stand before every text, as the context of its first bytes.
    """
    count = len(offsets) - 1
    begin = offsets[:-1] + np.arange(count) * (DEPTH + 2)
    sent = np.ones(len(data) + count * (DEPTH + 2), bool)
    for i in (*range(DEPTH), -1, -2):
        sent[(begin if i >= 0 else np.r_[begin[1:], len(sent)]) + i] = False
    wide = np.full(len(sent), SPACE, np.uint8)
    wide[sent] = LOWER[data]
    inside = NOT_SPACE[wide]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    for i in range(DEPTH):
        kept[begin + i] = True
    kept[np.r_[begin[1:], len(wide)] - 1] = True
    wide[~inside] = SPACE
    return wide[kept], np.cumsum(np.add.reduceat(kept, begin, dtype=np.int64))


def _strings_in(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) of every byte with the ``DEPTH`` bytes before it, in runs."""
    for row, _, data, offsets in blocks(column, PART_BYTES):
        text, ends = plain(data, offsets)
        for low in range(DEPTH, len(text), PART_BYTES):
            high = min(len(text), low + PART_BYTES)
            keys = text[low:high].astype(U64)
            for back in range(1, DEPTH + 1):
                keys |= text[low - back: high - back].astype(U64) << U64(64 - 8 * back)
            inside = np.clip(ends, low, high)
            whose = np.repeat(np.arange(len(ends)), np.diff(inside, prepend=low))
            # The spaces before a text are no part of it.
            begin = np.r_[0, ends[:-1]]
            before = (begin[:, None] + np.arange(DEPTH)).ravel() - low
            real = np.ones(high - low, bool)
            real[before[(before >= 0) & (before < high - low)]] = False
            if real.any():
                yield row + whose[real], keys[real].view(np.int64)


def parts(column: pa.Array, size: int = PART_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in runs of about ``size`` bytes: (first row, bytes, offsets). Longer ones are cut between words."""
    for row, _, data, offsets in blocks(column, size):
        if len(data) <= 2 * size:
            yield row, data, offsets
            continue
        spaces, begin = np.flatnonzero(~NOT_SPACE[data]), 0
        while begin < len(data):
            cut = np.searchsorted(spaces, begin + size)
            end = int(spaces[cut]) if cut < len(spaces) else len(data)
            yield row, data[begin:end], np.array([0, end - begin])
            begin = end


# The key of the token that ends a text, an empty word.
END = int(Spans(np.zeros(0, U64)).hash(np.zeros(1, int), np.zeros(1, int)).view(np.int64)[0])


def _words_in(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) of every word, in runs. The end of a text comes with its first part."""
    last = -1
    for row, data, offsets in parts(column):
        words = split_words(data, offsets, NOT_SPACE)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        ends = np.arange(len(offsets) - 1)[int(row == last):]
        last = row + len(offsets) - 2
        keys = Spans(LOWER_SYMBOLS[data]).hash(words.start, words.end).view(np.int64)
        yield row + np.r_[text, ends], np.r_[keys, np.full(len(ends), END)]


class Lookup:
    """Finds places of keys by their hash; keys whose slot is taken go to a further table."""

    def __init__(self, keys: np.ndarray, factor: int = 0x9E3779B97F4A7C15):
        self.keys, self.factor = keys, U64(factor)
        bits = max(4, 2 + len(keys).bit_length())
        self.shift = U64(64 - bits)
        self.slots = np.full(1 << bits, -1, np.int32)
        slot = self._slot(keys)
        self.slots[slot] = np.arange(len(keys), dtype=np.int32)
        self.left = np.flatnonzero(self.slots[slot] != np.arange(len(keys)))
        self.further = Lookup(keys[self.left], factor * 3 % (1 << 64)) if len(self.left) else None

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(U64) * self.factor >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 where it isn't held."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = self.slots[self._slot(keys)]
        at[self.keys[at] != keys] = -1
        missing = np.flatnonzero(at < 0)
        if self.further and len(missing):
            again = self.further.find(keys[missing])
            at[missing] = np.where(again < 0, -1, self.left[again])
        return at


# Words and byte strings are counted and looked up alike, told apart by their kind.
KINDS = (("word", _words_in), ("bytes", _strings_in))


def count_keys(texts: DataFrame) -> DataFrame:
    """Every distinct word and byte string of ``texts`` (text, learn): kind, key, uses, and uses in texts to learn from."""
    def together(held: list[pa.Table]) -> pa.Table:
        return (pa.concat_tables(held).group_by(["kind", "key"], use_threads=False).aggregate([("uses", "sum"), ("learnt", "sum")])
                .rename_columns(["kind", "key", "uses", "learnt"]).combine_chunks())

    def tally(batches):
        """Counts are added up in the task before they are sent, as many at a time as fit in memory."""
        held: list[pa.Table] = []
        for batch in batches:
            learn = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for kind, (_, keys_in) in enumerate(KINDS):
                for row, keys in keys_in(batch.column(0)):
                    for learnt in (False, True):
                        distinct, uses = np.unique(keys[learn[row] == learnt], return_counts=True)
                        held.append(pa.table({"kind": np.full(len(uses), kind, np.int32), "key": distinct, "uses": uses,
                                              "learnt": uses * learnt}))
                    if sum(map(len, held)) > 2 * TALLY_ROWS:
                        held = [together(held)]
                        if len(held[0]) > 1.5 * TALLY_ROWS:
                            yield from held[0].to_batches(1 << 16)
                            held = []
        if held:
            yield from together(held).to_batches(1 << 16)
        # The worker goes on to other tasks; what it no longer needs is given back.
        held.clear()
        pa.default_memory_pool().release_unused()

    return (texts.mapInArrow(tally, "kind int, key bigint, uses bigint, learnt bigint")
            .groupBy("kind", "key").agg(F.sum("uses").alias("uses"), F.sum("learnt").alias("learnt")))


def score_strings(strings: DataFrame) -> DataFrame:
    """The log10 probability of each byte string's last byte after the others: key, uses, score."""
    tasks = max(strings.sparkSession.sparkContext.defaultParallelism, -(-strings.count() // TREE_ROWS))
    apart = strings.select("key", "uses", "learnt").repartition(tasks, F.shiftrightunsigned("key", 64 - 8 * SPLIT_DEPTH))

    def whole(batches) -> tuple[pa.Table, np.ndarray, list[list[Nodes]]] | None:
        """A task holds all strings that share their last two bytes of context."""
        batches = list(batches)
        if not batches:
            return None
        table = pa.Table.from_batches(batches)
        keys = table["key"].to_numpy().view(U64)
        return table, keys, grow(keys, table["learnt"].to_numpy())

    def roots(batches):
        found = whole(batches)
        for bit, levels in enumerate(found[2] if found else []):
            top = levels[-1]
            yield pa.RecordBatch.from_pydict({
                "bit": np.full(len(top.keys), bit, np.int32), "key": top.keys.view(np.int64), "zeros": top.zeros,
                "ones": top.ones, "evidence": top.evidence})

    # At most 65,536 contexts of two bytes with 255 beginnings of a byte each, whatever the corpus.
    tops = apart.mapInArrow(roots, "bit int, key bigint, zeros double, ones double, evidence double").toPandas()
    upper = []
    for bit, rows in ((bit, tops[tops["bit"] == bit]) for bit in range(8)):
        levels, evidence = [], rows["evidence"].to_numpy()
        keys, zeros, ones = rows["key"].to_numpy().view(U64), rows["zeros"].to_numpy(), rows["ones"].to_numpy()
        for depth in range(SPLIT_DEPTH - 1, -1, -1):
            levels.append(Nodes(keys & _context(depth), zeros, ones, evidence))
            keys, zeros, ones, evidence = levels[-1].keys, levels[-1].zeros, levels[-1].ones, levels[-1].evidence
        upper.append(levels)

    def scores(batches):
        found = whole(batches)
        if found:
            table, keys, trees = found
            chance = log_probability(keys, [low + high for low, high in zip(trees, upper)])
            yield from table.select(["key", "uses"]).append_column("score", pa.array(chance)).combine_chunks().to_batches(1 << 16)

    return apart.mapInArrow(scores, "key bigint, uses bigint, score double")


def add_up(texts: DataFrame, values: list[DataFrame]) -> DataFrame:
    """Sum the values of all words and byte strings in each text.

    ``texts`` has columns that tell its rows apart, then the text. In its place
    come the number of keys of each kind (n_word, n_bytes) and the sums.
    ``values`` has a table for each kind with key, uses and one or more values
    for every key. The most used keys, at most ``FREQUENT`` a kind, are looked
    up in the tasks; the others, each rare, are joined.
    """
    size = F.floor(F.log2("uses")).cast("int")
    tables, others = [], []
    for frame in values:
        sizes = {r["size"]: r["count"] for r in frame.groupBy(size.alias("size")).count().collect()}
        least = next((s for s in sorted(sizes) if sum(n for t, n in sizes.items() if t >= s) <= FREQUENT), 64)
        tables.append([c.to_numpy() for c in frame.where(size >= least).drop("uses").toArrow().columns])
        others.append(frame.where(size < least).withColumnRenamed("key", "_key"))
    frequent = texts.sparkSession.sparkContext.broadcast(tables)
    del tables
    kept, names = texts.columns[:-1], [frame.columns[2:] for frame in values]
    sums = [*(f"n_{kind}" for kind, _ in KINDS), *sum(names, [])]

    def look_up(batches):
        lookups = [Lookup(keys) for keys, *_ in frequent.value]
        for batch in batches:
            for kind, (label, keys_in) in enumerate(KINDS):
                for row, keys in keys_in(batch.column(len(kept))):
                    first = int(row.min())
                    row, count = row - first, int(row.max()) - first + 1
                    at = lookups[kind].find(keys)
                    rare = np.flatnonzero(at < 0)
                    held = (row, at) if not len(rare) else (row[at >= 0], at[at >= 0])
                    found = {f"n_{label}": np.bincount(row, minlength=count)} | {
                        n: np.bincount(held[0], v[held[1]], count) for n, v in zip(names[kind], frequent.value[kind][1:])}
                    rare = rare[np.argsort(row[rare], kind="stable")]
                    ends = np.r_[0, np.cumsum(np.bincount(row[rare], minlength=count))].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(first, count) for c in batch.columns[:-1]), pa.array(np.full(count, kind, np.int32)),
                         *(pa.array(found[n].astype(float) if n in found else np.zeros(count)) for n in sums),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[rare]))],
                        names=[*kept, "_kind", *sums, "_rare"])
        pa.default_memory_pool().release_unused()

    columns = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[:-1]), "_kind int",
               *(f"{n} double" for n in sums), "_rare array<bigint>"]
    part = texts.mapInArrow(look_up, ", ".join(columns)).checkpoint()
    total = part.select(*kept, *sums)
    for kind, frame in enumerate(others):
        rare = part.where(F.col("_kind") == kind).select(*kept, F.explode("_rare").alias("_key")).join(frame, "_key")
        total = total.union(rare.select(*kept, *[n if n in names[kind] else F.lit(0.0).alias(n) for n in sums]))
    return total.groupBy(*kept).agg(*[F.sum(n).alias(n) for n in sums])


def score_language(documents: DataFrame, learn: Column, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model of those texts for which ``learn`` is true.

    A text counts as its words in lower case (A-Z) with one space after each,
    and one end. Returns for each row its id with n_tokens (words and end),
    n_known (tokens that the texts learnt from have), train_tokens (tokens
    learnt from), base_score (log10 probability by the tokens' shares, one added
    to each count), score (log10 probability by the context trees) and
    bits_per_byte (the code length that this gives).

    Null texts are scored as empty ones, and a null ``learn`` counts as false.
    Repeated rows and ids are scored one by one. Without texts to learn from
    every bit has probability one half. Other columns are left out.
    """
    checkpoint_root(documents.sparkSession)
    keys = count_keys(documents.select(F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))).checkpoint()
    words, strings = (keys.where(F.col("kind") == kind) for kind in range(len(KINDS)))
    total, distinct = words.agg(F.coalesce(F.sum("learnt"), F.lit(0)), F.count_if(F.col("learnt") > 0)).first()
    shares = words.select("key", "uses", (F.col("learnt") > 0).cast("double").alias("n_known"),
                          F.log10((F.col("learnt") + 1) / F.lit(float(total + distinct + 1))).alias("base_score"))
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    sums = add_up(rows, [shares, score_strings(strings).checkpoint()])
    return sums.select(F.col("_id").alias(doc_id), F.col("n_word").cast("long").alias("n_tokens"),
                       F.col("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                       "base_score", "score", (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
