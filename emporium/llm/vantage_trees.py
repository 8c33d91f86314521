"""Nearest vectors by inner product, from a vantage-point tree for each shard.

A tree splits its vectors by their angle to a vantage point.  By the triangle
inequality, a query can be no nearer to a branch than its own angle to the
vantage point differs from those in the branch, so most branches need no look.
The test can be relaxed: a factor above one skips more branches and may miss
some neighbours, and a factor of one finds all.

The largest inner product becomes the smallest angle once every vector is given
one more component that brings it to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch
from emporium.llm.tasks import map_batches

#: Components that one shard holds, 128 MiB in double precision.
SHARD_VALUES = 1 << 24
#: Vectors in a leaf, and queries that go down a tree together.
LEAF, TOGETHER = 256, 1024
#: More than the rounding error of an angle.
SLACK = 1e-6


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class VantageTree:
    """The vectors in the rows of `vectors`, none of them zero."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        longest = lengths.max()
        self._points = np.column_stack([vectors, np.sqrt(np.maximum(longest - lengths, 0))]) / np.sqrt(longest)
        self._order = np.arange(len(vectors))
        self._root = self._grow(0, len(vectors))
        self._points = np.ascontiguousarray(self._points[self._order])

    def _grow(self, start: int, stop: int) -> tuple:
        """A leaf (start, stop), or the vantage point, the angle that parts the
        branches, and for each branch its angles from and to, and its root."""
        if stop - start <= LEAF:
            return start, stop
        own = self._order[start:stop]
        points = self._points[own]
        # A point at the edge of the others tells them apart best.
        vantage = points[np.argmax(_angles(points @ points[0]))]
        angles = _angles(points @ vantage)
        half = (stop - start) // 2
        by_angle = np.argpartition(angles, half)
        self._order[start:stop] = own[by_angle]
        near, far = angles[by_angle[:half]], angles[by_angle[half:]]
        return (vantage, far.min(), (near.min(), near.max(), self._grow(start, start + half)),
                (far.min(), far.max(), self._grow(start + half, stop)))

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0) -> np.ndarray:
        """For each query the rows of its `k` nearest vectors, nearest first;
        -1 where there are fewer."""
        unit = queries / np.linalg.norm(queries, axis=1)[:, None]
        self._queries = np.column_stack([unit, np.zeros(len(unit))])
        self._best = np.full((len(unit), k), -np.inf)
        self._found = np.full((len(unit), k), -1)
        self._home = np.full(len(unit), -1)
        everyone = np.arange(len(unit))
        self._go_home(self._root, everyone)
        self._visit(self._root, everyone, relax)
        return self._found

    def _go_home(self, node: tuple, asking: np.ndarray) -> None:
        """Each query looks at one leaf first, for a bound on what to look for."""
        if not len(asking):
            return
        if len(node) == 2:
            self._look(node, asking)
            self._home[asking] = node[0]
            return
        vantage, border, near, far = node
        inside = _angles(self._queries[asking] @ vantage) < border
        self._go_home(near[2], asking[inside])
        self._go_home(far[2], asking[~inside])

    def _visit(self, node: tuple, asking: np.ndarray, relax: float) -> None:
        if len(node) == 2:
            self._look(node, asking[self._home[asking] != node[0]])
            return
        vantage, _, *branches = node
        angles = _angles(self._queries[asking] @ vantage)
        for low, high, branch in branches:
            gap = np.maximum(low - angles, angles - high)
            reach = _angles(self._best[asking, -1])
            going = asking[(gap * relax <= reach + SLACK)]
            if len(going):
                self._visit(branch, going, relax)

    def _look(self, leaf: tuple, asking: np.ndarray) -> None:
        """Takes the vectors of a leaf that are nearer than the farthest found."""
        start, stop = leaf
        cosines = self._queries[asking] @ self._points[start:stop].T
        query, at = np.nonzero(cosines >= self._best[asking, -1][:, None])
        changed = np.unique(query)
        k = self._best.shape[1]
        rows = np.concatenate([np.repeat(changed, k), query])
        values = np.concatenate([self._best[asking[changed]].ravel(), cosines[query, at]])
        found = np.concatenate([self._found[asking[changed]].ravel(), self._order[start + at]])
        order = np.lexsort((found, -values, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        order, rows, place = order[place < k], asking[rows[place < k]], place[place < k]
        self._best[rows, place] = values[order]
        self._found[rows, place] = found[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _answers(tree: VantageTree, ids: pa.Array, asked: pa.RecordBatch, k: int, relax: float) -> pa.RecordBatch:
    queries = _matrix(asked["vector"])
    found = tree.search(queries, k, relax)
    query, place = np.nonzero(found >= 0)
    vector = found[query, place]
    # Products are summed in the same order for all rows, so equal vectors tie.
    scores = np.sum(queries[query] * tree.vectors[vector], axis=1)
    return pa.record_batch({"query": asked["id"].take(pa.array(query)), "ids": ids.take(pa.array(vector)),
                            "score": scores})


def _search(batches: Iterator[pa.RecordBatch], k: int, relax: float) -> Iterator[pa.RecordBatch]:
    """Rows come by the number of components, the vectors before the queries, the
    vectors by id, so that the tree takes the smaller id of equal angles."""
    size, vectors, tree, ids = 0, [], None, None
    for batch in batches:
        sizes, asks = batch["size"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((sizes[1:] != sizes[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if start == stop:
                continue
            part = batch.slice(start, stop - start)
            if sizes[start] != size:
                size, vectors, tree = sizes[start], [], None
            if not asks[start]:
                vectors.append(part)
                continue
            if tree is None and vectors:
                tree = VantageTree(np.concatenate([_matrix(x["vector"]) for x in vectors]))
                ids = pa.concat_arrays([x["ids"] for x in vectors])
                vectors = []
            for at in range(0, len(part) if tree else 0, TOGETHER):
                yield _answers(tree, ids, part.slice(at, TOGETHER), k, relax)


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product with each query.

    Both tables have `vec_id` (a whole number) and `embedding` (an array of
    numbers).  Returns `query_id`, `rank` from 1, `vec_id` and `score`, the
    inner product in double precision; equal scores go by the smaller `vec_id`.
    A row is no neighbour of a query with its own id.  Rows with a NULL id, and
    vectors that are NULL, empty, zero or not finite, take no part, and vectors
    only meet those with as many components.  Other columns are ignored.

    With `relax` = 1 all neighbours are found; a larger factor skips more.
    Equal vectors are searched once, and of theirs only the k + 1 smallest ids
    are kept, since no others can be among the k nearest of any query.
    """
    if relax < 1:
        raise ValueError("relax must be 1 or more")
    scratch = Scratch(spark, "nearest")
    usable = lambda rows: rows.where(F.col("vec_id").isNotNull() & _usable("embedding")).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    by_id = Window.partitionBy("vector").orderBy("id")
    points = scratch.store(
        usable(vectors).withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    queries = usable(queries)
    asked = scratch.store(queries.groupBy("vector").agg(F.min("id").alias("id")), "queries")
    values = points.agg(F.sum(F.size("vector"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-values // SHARD_VALUES))
    rows = points.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"),
                         F.lit(None).cast("long").alias("id"), "ids", "vector")
    rows = rows.unionByName(asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id",
        F.lit(None).cast("array<long>").alias("ids"), "vector"))
    found = (rows.withColumn("size", F.size("vector")).repartitionById(shards, "shard")
             .sortWithinPartitions("size", "asks", "ids")
             .transform(map_batches, lambda batches: _search(batches, k + 1, relax),
                        "query long, ids array<long>, score double"))
    found = found.select("query", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
             .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")))
    lists = scratch.store(lists.join(asked.withColumnRenamed("id", "query"), "query"), "found")
    own = queries.join(lists, "vector").select(
        F.col("id").alias("query_id"),
        F.posexplode(F.slice(F.filter("near", lambda x: x.vec_id != F.col("id")), 1, k)).alias("place", "x"))
    return own.select("query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", "x.score")
