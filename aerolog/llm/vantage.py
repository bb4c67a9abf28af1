"""Nearest neighbours with a vantage-point tree for each shard of the vectors.

A tree splits its vectors by their distance to a chosen one. By the triangle
inequality a half can't hold a nearer vector when the query is further from the
dividing distance than its current k-th neighbour. ``relaxation`` multiplies
that gap: 1 keeps the search exact, more prunes sooner.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from aerolog.session import checkpoint_root

NEIGHBOURS = 10
SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
LEAF = 256
RELAXATION = 1.0
# Vector components subtracted at once, which bounds the memory of measuring distances.
DIRECT_VALUES = 1 << 21


class VantageTree:
    """A balanced tree over the rows of a matrix; leaves are runs of the reordered rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors = vectors.astype(np.float64)
        self.nodes: list[tuple] = []
        self._split(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _split(self, low: int, high: int) -> int:
        """Add the subtree of rows low:high: (low, high, vantage point, distance, near child, far child)."""
        at = len(self.nodes)
        self.nodes.append((low, high, None, 0.0, -1, -1))
        if high - low > LEAF:
            rows = self.order[low:high]
            # The row furthest from the first one sees the others at the most varied distances.
            first = self._distances(self.vectors[rows[0]], rows)
            point = self.vectors[rows[int(first.argmax())]]
            distances = self._distances(point, rows)
            middle = (high - low) // 2
            by = np.argpartition(distances, middle)
            self.order[low:high] = rows[by]
            self.nodes[at] = (low, high, point, float(distances[by[middle]]),
                              self._split(low, low + middle), self._split(low + middle, high))
        return at

    def _distances(self, point: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - point) ** 2).sum(axis=1))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float):
        """(query row, neighbour id, distance) of each query's k nearest with another id, ties to the smaller id."""
        # Stored as given; 32-bit sums would be rounded far beyond ``grain``.
        vectors = self.vectors.astype(np.float64)
        norms = (vectors ** 2).sum(axis=1)
        own = (queries ** 2).sum(axis=1)
        # More than the relative rounding error of a sum over all components.
        grain = 4 * (vectors.shape[1] + 4) * np.finfo(np.float64).eps
        best = np.full((len(queries), k), np.inf)
        place = np.full((len(queries), k), -1)

        def scan(low: int, high: int, rows: np.ndarray) -> None:
            """The product form is fast but rounds by the norms; whatever may be near enough is measured directly."""
            both = own[rows, None] + norms[low:high]
            least = both - 2 * queries[rows] @ vectors[low:high].T - grain * both
            possible = ~(least > best[rows, -1:] ** 2 * (1 + grain)) & (ids[rows, None] != self.ids[low:high])
            query, column = np.nonzero(possible)
            if not len(query):
                return
            query, column = rows[query], column + low
            step = max(1, DIRECT_VALUES // vectors.shape[1])
            direct = [np.sqrt(((queries[query[i:i + step]] - vectors[column[i:i + step]]) ** 2).sum(axis=1))
                      for i in range(0, len(query), step)]
            rows = np.unique(query)
            who = np.concatenate([np.repeat(rows, k), query])
            where = np.concatenate([place[rows].ravel(), column])
            distance = np.concatenate([best[rows].ravel(), *direct])
            order = np.lexsort((self.ids[where], distance, who))
            who, where, distance = who[order], where[order], distance[order]
            # An id with two vectors equally far away counts once.
            again = ((np.diff(who) == 0) & (distance[1:] == distance[:-1]) & np.isfinite(distance[1:])
                     & (self.ids[where[1:]] == self.ids[where[:-1]]))
            once = np.r_[True, ~again]
            who, where, distance = who[once], where[once], distance[once]
            first = np.searchsorted(who, rows)[:, None] + np.arange(k)
            best[rows], place[rows] = distance[first], where[first]

        home = np.zeros(len(queries), np.int64)

        def descend(node: int, rows: np.ndarray) -> None:
            """First every query's own leaf, which gives a distance to prune with."""
            low, high, point, radius, near, far = self.nodes[node]
            if point is None:
                home[rows] = node
                scan(low, high, rows)
                return
            inside = np.sqrt(((queries[rows] - point) ** 2).sum(axis=1)) < radius
            for child, part in ((near, rows[inside]), (far, rows[~inside])):
                if len(part):
                    descend(child, part)

        def visit(node: int, rows: np.ndarray) -> None:
            low, high, point, radius, near, far = self.nodes[node]
            if point is None:
                rows = rows[home[rows] != node]
                if len(rows):
                    scan(low, high, rows)
                return
            away = np.sqrt(((queries[rows] - point) ** 2).sum(axis=1))
            slack = grain * (away + radius)  # as distances are rounded
            for child, beyond in ((near, away - radius), (far, radius - away)):
                part = rows[relaxation * (beyond - slack) <= best[rows, -1] * (1 + grain)]
                if len(part):
                    visit(child, part)

        every = np.arange(len(queries))
        descend(0, every)
        visit(0, every)
        row, column = np.nonzero(np.isfinite(best))
        return row, self.ids[place[row, column]], best[row, column]


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one list of (id, vector) structs."""
    items = column.flatten()
    vectors = items.field(1)
    return (items.field(0).to_numpy(zero_copy_only=False),
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(items), -1))


def _grow(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            tree = pickle.dumps(VantageTree(*_matrix(batch.column(2).slice(i, 1))))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), batch.column(1).slice(i, 1),
                                              pa.array([tree], pa.binary())], names=["width", "shard", "tree"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, vec_id: str = "vec_id",
                       embedding: str = "embedding", k: int = NEIGHBOURS,
                       relaxation: float = RELAXATION) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance, ties to the smaller id.

    Every vector is indexed, in shards of about ``SHARD_VECTORS``; queries meet
    each shard in blocks of about ``QUERY_BLOCK``. Of vectors equal in every
    component only the k + 1 with the smallest ids can be among the nearest, so
    a tree holds no more of them. A candidate with the query's own id doesn't
    count. Ids or vectors that are null, vectors that are zero or hold a null
    or non-finite component take no part; repeated rows count once; vectors
    only meet those of their own length.

    Returns query_id, rank (from 1), vec_id and score (the distance).
    """
    if relaxation < 1:
        raise ValueError("relaxation must be 1 or more")
    checkpoint_root(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"))
                .where(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0)).distinct())

    def grouped(df: DataFrame, parts: int, name: str) -> DataFrame:
        """Lists of (id, vector), dealt by the hash of the id; a task each, as work and not bytes counts."""
        return (df.select(F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias(name),
                          F.struct("id", "vector").alias("row"))
                .repartition(parts, "width", name).groupBy("width", name).agg(F.collect_list("row").alias(f"{name}_rows")))

    copies = Window.partitionBy("vector").orderBy("id")
    indexed = (usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
               .checkpoint())
    asked = usable(queries).checkpoint()
    shards = max(1, -(-indexed.count() // SHARD_VECTORS))
    trees = grouped(indexed, shards, "shard").mapInArrow(_grow, "width int, shard bigint, tree binary").checkpoint()
    # Each block goes to every shard, so the shards, not the vectors' length, spread the search.
    blocks = (grouped(asked, max(1, -(-asked.count() // QUERY_BLOCK)), "block")
              .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
              .repartition(shards, "width", "shard"))
    pairs = trees.repartition(shards, "width", "shard").join(blocks, ["width", "shard"]).select("tree", "block_rows")

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids, matrix = _matrix(batch.column(1).slice(i, 1))
                row, found, distance = pickle.loads(batch.column(0)[i].as_py()).search(
                    ids, matrix.astype(np.float64), k, relaxation)
                # Rows that share an id share a block and a shard, so repeated results can only meet here.
                once = np.unique(np.rec.fromarrays([ids[row], found, distance]))
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(once[f])) for f in once.dtype.names],
                                                 names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
