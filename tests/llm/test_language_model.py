"""Context trees against their definition, and text scores against plain counting."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolog.llm import context_trees as trees


def _kt(zeros, ones):
    log = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
    return log


def _weighted(samples, depth=0):
    """Log probability of (context, bit) samples: half the estimate here, half the product over longer contexts."""
    own = _kt(*(sum(b == v for _, b in samples) for v in (0, 1)))
    if depth == trees.DEPTH:
        return own
    split = {}
    for context, bit in samples:
        split.setdefault(context[-1 - depth], []).append((context, bit))
    return np.logaddexp(own, sum(_weighted(s, depth + 1) for s in split.values())) - math.log(2)


def test_predictions_are_ratios_of_weighted_probabilities():
    text = b" " * trees.DEPTH + b"the cat sat on the mat, the cat "
    places = range(trees.DEPTH, len(text))
    strings = np.array([int.from_bytes(text[i - trees.DEPTH: i][::-1].ljust(7, b"\0") + text[i: i + 1], "big") for i in places], np.uint64)
    keys, counts = np.unique(strings, return_counts=True)
    split, trees.SPLIT_DEPTH = trees.SPLIT_DEPTH, 0
    try:
        found = dict(zip(keys.tolist(), trees.log_probability(keys, trees.grow(keys, counts))))
    finally:
        trees.SPLIT_DEPTH = split
    for key, at in list(zip(strings.tolist(), places))[::5]:
        expected = 0.0
        for bit in range(8):
            prefix = text[at] >> (8 - bit)
            samples = [(text[i - trees.DEPTH: i], text[i] >> (7 - bit) & 1) for i in places if text[i] >> (8 - bit) == prefix]
            now = (text[at - trees.DEPTH: at], text[at] >> (7 - bit) & 1)
            expected += _weighted([*samples, now]) - _weighted(samples)
        assert found[key] == pytest.approx(expected / math.log(10), abs=1e-9)


def _documents(spark):
    words = ["the", "cat", "sat", "on", "a", "mat", "Über", "naïve"]
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(draw.choice(words, 1 + i % 30)) + "\n" * (i % 3)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \t "), (7, "the same id"), (103, "unseen WORDS here"), (None, "no id")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("mine"))


def test_base_scores_equal_plain_counting_with_and_without_the_join(spark, monkeypatch):
    rows, documents = _documents(spark)
    tokens = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]) for i, t in rows]
    seen = Counter(w for i, ws in tokens if i is not None and i < 50 for w in ws)
    total = sum(seen.values())
    expected = sorted(((i is None, i or 0, len(ws), sum(seen[w] > 0 for w in ws),
                        sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)) for i, ws in tokens))
    results = []
    for limit in (trees.FREQUENT, 4):
        monkeypatch.setattr(trees, "FREQUENT", limit)
        scored = trees.score_language(documents, F.col("doc_id") < 50).collect()
        assert {r["train_tokens"] for r in scored} == {total}
        found = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["base_score"]) for r in scored)
        assert [f[:4] for f in found] == [e[:4] for e in expected]
        assert [f[4] for f in found] == pytest.approx([e[4] for e in expected])
        results.append(sorted((str(r["doc_id"]), r["n_tokens"], round(r["score"], 6)) for r in scored))
    assert results[0] == results[1]


def test_no_text_to_learn_from_and_no_rows(spark):
    _, documents = _documents(spark)
    scored = trees.score_language(documents.where("doc_id = 101"), F.lit(False)).first()
    assert scored["score"] == pytest.approx(8 * math.log10(0.5)) and scored["train_tokens"] == 0
    assert trees.score_language(documents.limit(0), F.lit(True)).count() == 0


def test_long_texts_are_cut_between_words():
    text = "word another \n" * 1000
    runs = list(trees.parts(pa.array(["short", text, None]), size=500))
    assert sum(len(data) for row, data, _ in runs if row == 1) == len(text)
    assert all(data[0] in b" \n" for row, data, _ in runs[2:] if row == 1)


def test_a_learnt_language_is_more_likely(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = trees.score_language(documents, ~held_out)
    shuffled = documents.where(held_out).select("doc_id", F.reverse("text").alias("text"))
    both = trees.score_language(documents.where(~held_out).select("doc_id", "text").union(
        shuffled.select(-F.col("doc_id") - 1, "text")), F.col("doc_id") >= 0)
    forward = scored.where(held_out).agg(F.sum("score")).first()[0]
    assert forward > both.where("doc_id < 0").agg(F.sum("score")).first()[0]
