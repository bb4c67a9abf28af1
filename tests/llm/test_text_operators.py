"""Text operators against plain Python versions, on small rows made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from aerolog.llm.decontamination import find_benchmark_passages
from aerolog.llm.simhash import near_duplicate_groups
from aerolog.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id bigint, text string, spans int, node string"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"W{draw.randrange(vocabulary)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, null and blank texts, repeated rows, a missing id."""
    shared, base = words(1, 70), words(2, 300)
    near = [*base]
    near[150] = "changed"
    rows = [
        (5, " ".join(base)), (3, " ".join(base)), (9, "\t".join(near)), (9, "\t".join(near)),
        (7, " ".join([*words(4, 30), *shared, *words(5, 40)])),
        (2, " ".join([*shared[5:], *words(6, 200)])), (8, " ".join([*words(7, 20), *shared[:49]])),
        (11, " ".join([*shared, *words(8, 10), *shared])), (12, " ".join(words(9, 20_000))),
        (13, None), (14, ""), (15, " \n\t"), (16, "one two"), (17, "One  two"), (None, " ".join(base)),
    ]
    return [(i, t, 1, "x") for i, t in rows]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_a_window_by_window_version(spark, texts):
    got = sorted(map(tuple, remove_repeated_passages(spark.createDataFrame(texts, SCHEMA)).collect()), key=repr)
    earliest: dict = {}
    for i, text, *_ in texts:
        w = split(text)
        for j in range(len(w) - 49 if i is not None else 0):
            window = tuple(w[j: j + 50])
            earliest[window] = min(earliest.get(window, i), i)
    want = []
    for i, text, *_ in texts:
        w = split(text)
        gone = set()
        for j in range(len(w) - 49 if i is not None else 0):
            if earliest[tuple(w[j: j + 50])] < i:
                gone.update(range(j, j + 50))
        want.append((i, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    assert got == sorted(want, key=repr)
    assert any(r[3] for r in want)


def simhash(text: str | None) -> int:
    w = split("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i: i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, set[int]], distance: int) -> dict[int, int]:
    """Smallest id reachable from each, by comparing all."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                near = any((x ^ y).bit_count() <= distance for x in prints[a] for y in prints[b])
                if near and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicates_match_comparing_all(spark, texts):
    got = near_duplicate_groups(spark.createDataFrame(texts, SCHEMA)).collect()
    prints: dict[int, set[int]] = {}
    for i, text, *_ in texts:
        if i is not None:
            prints.setdefault(i, set()).add(simhash(text))
    group = groups_of(prints, 3)
    assert len(got) == len(texts)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert row.fingerprint % (1 << 64) in prints[row.doc_id]
            assert row.component_id == group[row.doc_id]
    assert group[5] == 3 and group[15] == 13


def test_links_find_every_pair_within_the_distance(spark, monkeypatch):
    """Chains of prints a few bits apart, compared in blocks far smaller than the group."""
    from aerolog.llm import simhash as module
    from aerolog.operators.components import smallest_reachable
    monkeypatch.setattr(module, "GROUP_BLOCK", 8)
    draw = np.random.default_rng(3)
    values = []
    for _ in range(12):
        value = int(draw.integers(0, 1 << 63))
        for _ in range(12):
            values.append(value)
            for bit in draw.choice(64, int(draw.integers(1, 5)), replace=False):
                value ^= 1 << int(bit)
    prints = {i: {v} for i, v in enumerate(dict.fromkeys(values))}
    nodes = spark.createDataFrame([(i, int(np.uint64(v).view(np.int64))) for i, s in prints.items() for v in s],
                                  "node bigint, fingerprint bigint")
    links = module.link_fingerprints(nodes, 3)
    got = {r.node: r.component for r in smallest_reachable(links, "a", "b").collect()}
    assert {i: got.get(i, i) for i in prints} == groups_of(prints, 3)


def test_benchmark_passages_match_a_window_by_window_version(spark, texts):
    base = split(texts[0][1])
    items = [(1, " ".join(base[40:60]).upper()), (10, " ".join(base[55:64])), (2, "; ".join(split(texts[4][1])[25:40])),
             (3, "ONE two"), (4, None), (5, "?!"), (6, " ".join(words(99, 30))), (None, " ".join(base[200:215])),
             (1, " ".join(base[40:60]))]
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_hit, tuple(r["items"])) for r in find_benchmark_passages(
        spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")).collect())

    def terms(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    want = []
    for i, text, *_ in texts:
        w, hit, found = terms(text), set(), set()
        for item, passage in items:
            p = terms(passage)
            n = min(10, len(p))
            windows = {tuple(p[j: j + n]) for j in range(len(p) - n + 1)} if n else set()
            at = [j for j in range(len(w) - n + 1) if tuple(w[j: j + n]) in windows] if n else []
            hit.update(x for j in at for x in range(j, j + n))
            if at and item is not None:
                found.add(str(item))
        want.append((i is None, i or 0, len(w), len(hit), tuple(sorted(found))))
    assert got == sorted(want)
    assert {"1", "10", "2", "3"} <= {x for r in want for x in r[4]}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_passages(none, items).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert [r.n_hit for r in find_benchmark_passages(some, items).collect()] == [0]


def test_one_of_each_stays_where_ids_are_missing_or_repeated(spark):
    """Rows 1 and 2 share an id but not a text; copies of both stand under other ids or none."""
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "blue"))
    rows = [(5, one), (5, two), (3, two), (None, one), (None, one), (7, one)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r.text for r in kept.collect()) == sorted([one, two])
