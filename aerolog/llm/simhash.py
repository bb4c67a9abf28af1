"""Near-duplicate documents by SimHash fingerprints and chained bit budgets.

Two 64-bit fingerprints that differ in at most t bits, cut into m segments on
a ring, have a start from which every chain of l segments differs in at most
l * t / m bits. The first segments of such a chain are therefore equal but for
a few, and those equal segments are the keys candidates are joined on. Chains
are checked against their budgets before the whole distance is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.textbytes import LOWER, U64, blocks
from aerolog.operators.components import smallest_reachable
from aerolog.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 8
SEED = 42
# Fingerprints compared in one task at a time; larger groups are compared block by block.
GROUP_BLOCK = 1024


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """SimHash of each document in a run: majority of each bit over its shingles' XXH64."""
    text = LOWER[data].tobytes()
    hashes: list[int] = []
    counts = np.zeros(len(offsets) - 1, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(len(counts)):
        words = text[offsets[i]: offsets[i + 1]].split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-1].tolist()]
        stops = ends[min(shingle, len(words)) - 1:].tolist()
        hashes.extend([digest(joined[s: e - 1], SEED) for s, e in zip(starts, stops, strict=False)])
        counts[i] = len(stops)
    out = np.zeros(len(counts), U64)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(np.array(hashes, U64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        firsts = np.r_[0, np.cumsum(counts[some])[:-1]]
        ones = np.add.reduceat(bits, firsts, axis=0, dtype=np.int64)
        out[some] = np.packbits(ones * 2 > counts[some][:, None], axis=1, bitorder="little").view(U64)[:, 0]
    return out


def fingerprint_documents(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id and fingerprint (the 64 bits as a signed long); texts without words get 0."""
    def run(batches):
        for batch in batches:
            for row, to, data, offsets in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, to - row),
                     pa.array(_fingerprints(data, offsets, shingle_words).view(np.int64))],
                    names=["doc_id", "fingerprint"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint")


def _chain_keys(max_distance: int) -> list[tuple[int, tuple[int, ...]]]:
    """Start of a chain and the segments of it that may be required equal.

    The chain is the shortest that leaves 32 equal bits, or else the ring.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be below {SEGMENTS}")
    budget = [length * max_distance // SEGMENTS for length in range(SEGMENTS + 1)]
    length = next((n for n in range(1, SEGMENTS + 1) if n - budget[n] >= 4), SEGMENTS)
    keys = []
    for unequal in combinations(range(length), budget[length]):
        if all(sum(p < n for p in unequal) <= budget[n] for n in range(length + 1)):
            keys.extend((start, tuple((start + p) % SEGMENTS for p in range(length) if p not in unequal))
                        for start in range(SEGMENTS))
    return keys


def _within_budgets(a: np.ndarray, b: np.ndarray, start: np.ndarray, max_distance: int) -> np.ndarray:
    """Pairs whose chain keeps to its budgets all the way round, then the full distance check."""
    differ = np.bitwise_count((a ^ b).view(np.uint8).reshape(-1, SEGMENTS))
    total = np.zeros(len(a), np.int64)
    kept = np.ones(len(a), bool)
    rows = np.arange(len(a))
    for length in range(1, SEGMENTS + 1):
        total += differ[rows, (start + length - 1) % SEGMENTS]
        kept &= total <= length * max_distance // SEGMENTS
    return kept & (np.bitwise_count(a ^ b) <= max_distance)


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items, the first item it is linked with, directly or through others."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _linked(group: np.ndarray, start: np.ndarray, fingerprint: np.ndarray, max_distance: int) -> np.ndarray:
    """For rows sorted by group, the first row of the same group each is connected with."""
    n = len(group)
    left = np.searchsorted(group, group, "right") - np.arange(n)
    at, step, pairs = np.arange(n), 1, []
    while len(at := at[left[at] > step]):
        near = _within_budgets(fingerprint[at], fingerprint[at + step], start[at], max_distance)
        pairs.append((at[near], at[near] + step))
        step += 1
    if not pairs:
        return np.arange(n)
    return _forest(n, np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs]))


def _links_of_groups(max_distance: int):
    """Task body: rows sorted by (key, start, part) in, one link per connected row out."""
    def emit(table: pa.Table):
        columns = [table.column(c).to_numpy() for c in ("key", "chain", "part")]
        change = np.zeros(table.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        node = table.column("node").to_numpy()
        first = _linked(np.cumsum(change), columns[1] % SEGMENTS, table.column("fingerprint").to_numpy().view(U64),
                        max_distance)
        moved = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[first[moved]])], names=["a", "b"])

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table]).combine_chunks()
            last = np.ones(table.num_rows, bool)
            for c in ("key", "chain", "part"):
                column = table.column(c).to_numpy()
                last &= column == column[-1:]
            cut = table.num_rows - int(np.argmin(last[::-1])) if not last.all() else 0
            if cut:
                yield emit(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None and held.num_rows:
            yield emit(held)

    return run


def link_fingerprints(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``max_distance`` bits.

    ``nodes`` has distinct fingerprints and a node number for each. A group of
    candidates gives one link per connected member, not one per pair. Groups
    above ``GROUP_BLOCK`` are split into parts and each pair of parts is
    compared in a task of its own, so no task holds a whole large group.
    """
    keys = _chain_keys(max_distance)
    segment = [F.shiftrightunsigned("fingerprint", 8 * s).bitwiseAND(255) for s in range(SEGMENTS)]

    def packed(segments):
        out = F.lit(0).cast("long")
        for s in segments:
            out = F.shiftleft(out, 8).bitwiseOR(segment[s])
        return out

    # `chain` numbers the pattern; its remainder by SEGMENTS is where the chain starts.
    probes = nodes.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i // SEGMENTS * SEGMENTS + start).alias("chain"), packed(segments).alias("key"))
        for i, (start, segments) in enumerate(keys)])).alias("k")).select("node", "fingerprint", "k.*")
    shared = (probes.groupBy("key", "chain").agg(F.count("*").alias("size")).where("size > 1")
              .withColumn("parts", F.ceil(F.col("size") / GROUP_BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    grouped = (probes.join(shared, ["key", "chain"])
               .select("key", "chain", "node", "fingerprint", own.alias("own"),
                       F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
               .select("key", "chain", (F.greatest("own", "other") * F.lit(1 << 31).cast("long")
                                        + F.least("own", "other")).alias("part"), "node", "fingerprint"))
    return (grouped.repartition("key", "chain", "part").sortWithinPartitions("key", "chain", "part")
            .mapInArrow(_links_of_groups(max_distance), "a bigint, b bigint"))


def near_duplicate_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near-duplicates.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Documents link when their fingerprints differ in at most ``max_distance``
    bits, and groups are what links connect. Null, empty and blank texts have
    fingerprint 0 and link like any other. Rows without a doc_id get their
    fingerprint but link nothing: their group is null. Repeated rows stay.

    Returns doc_id, fingerprint (long) and component_id.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprint_documents(documents, doc_id=doc_id, text=text, shingle_words=shingle_words).checkpoint()
    nodes = (prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
             .withColumn("node", F.col("fingerprint")).checkpoint())
    component = smallest_reachable(link_fingerprints(nodes.drop("first"), max_distance), "a", "b")
    groups = nodes.join(component, "node", "left").select(
        "fingerprint", "first", F.coalesce("component", "node").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(smallest, "component").select("fingerprint", "component_id")
    return (prints.join(groups, "fingerprint", "left")
            .select("doc_id", "fingerprint",
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
