"""Hard negatives against comparing every pair."""

import numpy as np
from pyspark.sql import functions as F

from aerolog.llm import negatives
from aerolog.llm.negatives import mine_hard_negatives


def _expected(rows, anchors):
    out = []
    for anchor, vector, label in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(out)


def test_equals_all_pairs_with_copies_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD_VECTORS", 150)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 40)
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 10, (500, 6))
    vectors[100:260] = vectors[100]  # copies that fill more than one place
    vectors[300:310] = 0
    rows = [(i, [float(x) for x in v], int(draw.integers(4)) if i % 3 else 0) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 6, 1), (900, None, 1), (901, [1.0] * 6, None), (902, [float("nan")] * 6, 1),
           (903, [None] * 6, 1), (904, [], 1), (905, [1.0, 2.0], 1), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("x"))
    anchors = {i for i in range(500) if i % 7 == 0}
    found = mine_hard_negatives(table, table.where("vec_id % 7 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, anchors)


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table, table).count() == 0


def test_members_stop_walking_when_nothing_further_can_count(monkeypatch):
    monkeypatch.setattr(negatives, "STEP", 16)
    draw = np.random.default_rng(1)
    base = np.eye(8)[draw.integers(8, size=800)] + draw.normal(0, 0.05, (800, 8))
    read = []
    class Watched(np.ndarray):
        def __getitem__(self, item):
            read.append(np.size(item) if isinstance(item, np.ndarray) else 0)
            return super().__getitem__(item)
    candidates = {"id": np.arange(800), "label": np.full(800, "a"), "vector": base.view(Watched)}
    members = {"id": np.array([-1]), "label": np.array(["a"]), "vector": base[:1] * 1.0, "lowest": np.array([-np.inf]),
               "highest": np.array([np.inf])}
    who, score, ids = negatives.walk(candidates, members, True, 3)
    assert ids.tolist() == np.argsort(-(base @ base[0]), kind="stable")[:3].tolist()
    assert sum(read) < 800
