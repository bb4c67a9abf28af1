"""Hard negatives for contrastive training, from candidate lists that a cluster of anchors shares.

Anchors that point in similar directions form a cluster. No member is further
from the cluster's centre than the widest one, so a candidate's angle to the
centre bounds its inner product with every member. Candidates are sorted by that
bound once per cluster, and each member walks the list until the bound shows
that nothing further on can count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.session import checkpoint_root

SHARD_VECTORS = 4096
CLUSTERS = 32
# Anchors that the clusters' centres are learnt from, and anchors sent to a shard at once.
CENTRE_SAMPLE = 4096
ANCHOR_BLOCK = 8192
STEP = 512
# More than the relative rounding error of angles and products.
SLACK = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def find_centres(sample: np.ndarray, clusters: int, passes: int = 5) -> np.ndarray:
    """Directions that the sample gathers around (spherical k-means)."""
    sample = _unit(sample)
    centres = sample[:: max(1, len(sample) // clusters)][:clusters]
    for _ in range(passes):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in sample.T], axis=1)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _unit(sums), centres)
    return centres


def _first(k: int, who: np.ndarray, score: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """The first k rows of each ``who``: highest score, then smallest id."""
    order = np.lexsort((ids, -score, who))
    who = who[order]
    best = np.arange(len(who)) - np.searchsorted(who, who) < k
    return [who[best], score[order][best], ids[order][best]]


def walk(candidates: dict, members: dict, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(member, score, candidate id) of each member's k best candidates within its range of scores.

    Both hold id, label and vector; members also lowest and highest, the range
    of allowed scores. A candidate with the member's own id doesn't count.
    """
    vectors, queries = candidates["vector"], members["vector"]
    lengths, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    centre = _unit(_unit(queries).sum(axis=0))
    widest = np.arccos(np.clip(_unit(queries)[reach > 0] @ centre, -1, 1)).max(initial=0)
    angles = np.arccos(np.clip(_unit(vectors) @ centre, -1, 1))
    # Rounding can move an angle near 0 by the root of the error of its cosine.
    bound = lengths * (np.cos(np.maximum(0, angles - widest - 1e-7)) + SLACK)
    order = np.argsort(-bound, kind="stable")
    found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
    needed = members["lowest"].copy()
    for low in range(0, len(order), STEP):
        part = order[low: low + STEP]
        walking = np.flatnonzero(reach * bound[part[0]] >= needed)
        if not len(walking):
            break
        scores = queries[walking] @ vectors[part].T
        fits = ((members["label"][walking, None] == candidates["label"][part]) == same_label)
        fits &= (members["id"][walking, None] != candidates["id"][part]) & (scores >= needed[walking, None])
        fits &= scores <= members["highest"][walking, None]
        row, column = np.nonzero(fits)
        found = _first(k, np.r_[found[0], walking[row]], np.r_[found[1], scores[row, column]],
                       np.r_[found[2], candidates["id"][part[column]]])
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        last = np.searchsorted(found[0], full, "right") - 1
        needed[full] = np.maximum(needed[full], found[1][last])
    return tuple(found)


def _columns(rows: pa.Array) -> dict[str, np.ndarray]:
    """The fields of one list of structs as arrays, vectors as a matrix."""
    items = rows.flatten()
    fields = {f.name: items.field(i) for i, f in enumerate(items.type)}
    vectors = fields.pop("vector")
    return {n: c.to_numpy(zero_copy_only=False) for n, c in fields.items()} | {
        "vector": vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(items), -1)}


def _dealt(df: DataFrame, parts: int, name: str, keys: tuple = ("width",)) -> DataFrame:
    """Lists of rows of bounded size, dealt by the hash of the id."""
    rest = [c for c in df.columns if c not in keys]
    return (df.select(*keys, F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).alias(name), F.struct(*rest).alias("row"))
            .groupBy(*keys, name).agg(F.collect_list("row").alias(f"{name}_rows")))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3, least: int = 50,
                        most: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the closest vectors of other labels that aren't too close.

    Closeness is the inner product; higher comes first, ties by smaller id. An
    anchor's positives are its first ``positives`` other vectors of its label.
    A negative scores between ``least`` and ``most`` per cent of the positive.
    The search is exact. Scores are exact too where components are whole numbers
    and products stay below 2**53.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a null id, label or vector, an empty vector or
    a null or non-finite component take no part; repeated rows count once;
    vectors only meet those of their own length; other columns are left out.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                          F.col(embedding).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
                .withColumn("width", F.size("vector")).distinct())

    # Of equal vectors with one label only those with the smallest ids can be among the first.
    copies = Window.partitionBy("vector", "label").orderBy("id")
    indexed = (usable(vectors).withColumn("copy", F.row_number().over(copies))
               .where(F.col("copy") <= max(positives, negatives) + 1).drop("copy").checkpoint())
    asked = usable(anchors).checkpoint()
    shards = max(1, -(-indexed.count() // SHARD_VECTORS))
    lists = _dealt(indexed, shards, "shard").checkpoint()

    # Every length of vector has centres of its own; a bounded sample of anchors settles them.
    sample = asked.select("width", "vector").orderBy(F.xxhash64("id", "vector")).limit(CENTRE_SAMPLE).toPandas()
    centres = {width: find_centres(np.array(part["vector"].tolist()), CLUSTERS) for width, part in sample.groupby("width")}

    def assign(batches):
        for batch in batches:
            widths, column = batch.column(3).to_numpy(), batch.column(2)
            cluster = np.zeros(len(widths), np.int32)
            for width in set(widths.tolist()) & set(centres):
                rows = np.flatnonzero(widths == width)
                matrix = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
                cluster[rows] = (matrix @ centres[width].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster)], names=[*batch.schema.names, "cluster"])

    placed = asked.mapInArrow(assign, "id bigint, label string, vector array<double>, width int, cluster int").checkpoint()

    def search(members: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Each member's k best candidates of all shards: id, positive, score and found."""
        blocks = max(1, -(-members.count() // ANCHOR_BLOCK))
        groups = (_dealt(members, blocks, "block", ("width", "cluster"))
                  .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
        pairs = (lists.repartition(shards, "width", "shard").join(groups.repartition(shards, "width", "shard"), ["width", "shard"])
                 .select("shard_rows", "block_rows"))

        def task(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    members = _columns(batch.column(1).slice(i, 1))
                    who, score, found = walk(_columns(batch.column(0).slice(i, 1)), members, same_label, k)
                    yield pa.RecordBatch.from_pydict({
                        "id": members["id"][who], "key": members["key"][who], "positive": members["positive"][who],
                        "positive_score": members["positive_score"][who], "found": found, "score": score})

        order = Window.partitionBy("key", "positive").orderBy(F.col("score").desc(), "found")
        return (pairs.mapInArrow(task, "id bigint, key bigint, positive bigint, positive_score double, found bigint, score double")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    # Anchors that share an id but not their label or vector are mined one by one.
    own = placed.withColumn("key", F.xxhash64("id", "label", "vector"))
    endless = F.lit(float("inf"))
    near = search(own.select("*", F.lit(0).cast("long").alias("positive"), F.lit(0.0).alias("positive_score"),
                             (-endless).alias("lowest"), endless.alias("highest")), True, positives)
    pairs = near.select("key", F.col("found").alias("positive"), F.col("score").alias("positive_score")).checkpoint()
    # Members are scaled by 100, so that percentages of whole numbers are compared exactly.
    ranged = own.join(pairs, "key").select(
        "id", "label", F.transform("vector", lambda x: x * 100).alias("vector"), "width", "cluster", "key", "positive", "positive_score",
        (F.col("positive_score") * least).alias("lowest"), (F.col("positive_score") * most).alias("highest"))
    return search(ranged, False, negatives).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", (F.col("score") / 100).alias("negative_score"))
