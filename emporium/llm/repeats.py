"""Passages that repeat across documents: the parts that do not depend on how
a text is cut into units.

Of equal windows, the one in the document with the smallest id is the original;
those in later documents are repeats.  Tables name documents by row, and carry
the id as `doc` for that comparison.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch

#: Stands for a NULL id: such documents come last, and none is before another.
LAST = 2**63 - 1


def order_of(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST))


def shared_places(scratch: Scratch, anchors: DataFrame) -> DataFrame:
    """`row` and the sorted `places` of its anchors that other documents have.

    `anchors`: `anchor` (a hash), `doc`, `row` and `place`.  Equal anchors meet
    as one row for each task, and the join that follows can split a frequent
    one, so no task gets all its places.
    """
    shared = scratch.store(anchors.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                           .where("first < last").select("anchor"), "shared")
    # A hash join spares sorting the anchors, which are many more.
    places = scratch.store(anchors.join(shared.hint("shuffle_hash"), "anchor").groupBy("row")
                           .agg(F.array_sort(F.collect_list("place")).alias("places")), "places")
    scratch.drop("shared")
    return places


def repeated(scratch: Scratch, windows: DataFrame, name: str) -> DataFrame:
    """The rows of `windows` whose hashes `h1` and `h2` an earlier document has."""
    first = scratch.store(windows.groupBy("h1", "h2").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                          .where("first < last").select("h1", "h2", "first"), f"{name}-first")
    return windows.join(first.hint("shuffle_hash"), ["h1", "h2"]).where("doc > first").drop("first")


def covered(n: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `n` units lie in any of the ranges."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0
