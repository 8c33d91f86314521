"""Conversations from reply trees.

Messages name the message they answer.  Repeated self-joins, each over twice
the distance of the one before, pair each leaf with all messages above it, so a
thread of n messages takes log2(n) joins.  Each root-to-leaf path becomes one
conversation, and the paths of one root are ranked by score.

Template of a formatted message::

    <|role|>text<|end|>

Control strings inside roles and texts are escaped: `&`, `<`, `>` and `[` become
`&amp;`, `&lt;`, `&gt;` and `&#91;`, so no text can open or close a turn here or in the
templates that mark turns with `<s>` or `[INST]`, and `unescape` gives the text
back.

Only built-in Spark expressions run here.  A conversation is one row of the
result and must fit in memory, as any row of a table must.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch

ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "[": "&#91;"}
TURN, CLOSE, END = "<|", "|>", "<|end|>"


def escape(text: Column) -> Column:
    """`text` without control strings; '' for NULL."""
    return reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), ESCAPES.items(), F.coalesce(text, F.lit("")))


def unescape(text: Column) -> Column:
    return reduce(lambda c, e: F.replace(c, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES.items()), text)


def leaf_paths(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Pairs (leaf, id, distance): each leaf with itself and every message above.

    `messages` has `id` and `parent`, the id of the message answered.  A NULL
    parent, or one that is not in the table, makes a root.  Messages that
    answer each other in a ring have no root and give no path.
    """
    scratch = Scratch(spark, "reply-trees")
    nodes = scratch.store(messages.select("id", "parent"), "nodes")
    known = nodes.select(F.col("id").alias("parent"))
    up = scratch.store(nodes.join(known, "parent", "left_semi").select("id", F.col("parent").alias("above")), "up-0")
    paths = nodes.join(up.select(F.col("above").alias("id")), "id", "left_anti").select(
        F.col("id").alias("leaf"), "id", F.lit(0).alias("distance"))
    paths = scratch.store(paths, "paths-0")
    for step in count():
        if up.isEmpty():
            return paths
        # `up` leads 2**step messages up; `paths` holds all nearer ones.
        further = paths.join(up, "id").select("leaf", F.col("above").alias("id"),
                                              (F.col("distance") + F.lit(2**step)).alias("distance"))
        paths = scratch.store(paths.unionByName(further), f"paths-{step + 1}")
        up = scratch.store(up.alias("a").join(up.alias("b"), F.col("a.above") == F.col("b.id"))
                           .select("a.id", "b.above"), f"up-{step + 1}")


def format_trees(spark: SparkSession, messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One conversation per root-to-leaf path of `messages`.

    `messages`: `id` (unique), `parent`, `role`, `text` and `score`.  NULL
    roles and texts count as empty, NULL scores as 0; other columns are
    ignored.  Returns `root`, `leaf`, `rank` (1 for the branch of `root` with
    the highest mean score; ties by leaf id), `formatted`, and `segments`: the
    parts of `formatted` in order, each with a flag `learned` that is true for
    texts of `learned_role` alone.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    part = lambda body, learned: F.struct(body.alias("text"), learned.alias("learned"))
    said = messages.select(
        "id", F.coalesce("score", F.lit(0.0)).alias("score"),
        F.array(part(F.concat(F.lit(TURN), role, F.lit(CLOSE)), F.lit(False)),
                part(text, F.coalesce(F.col("role") == learned_role, F.lit(False))),
                part(F.lit(END), F.lit(False))).alias("parts"))
    turn = F.struct((-F.col("distance")).alias("place"), "id", "parts")
    threads = (leaf_paths(spark, messages).join(said, "id").groupBy("leaf")
               .agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.avg("score").alias("score"))
               .select("leaf", F.col("turns")[0]["id"].alias("root"), "score",
                       F.flatten(F.col("turns.parts")).alias("segments")))
    threads = Scratch(spark, "threads").store(threads, "threads")
    # Ranked on ids and scores alone, so that no text is sorted.
    better = Window.partitionBy("root").orderBy(F.desc("score"), "leaf")
    ranks = threads.select("leaf", F.row_number().over(better).alias("rank"))
    return threads.join(ranks, "leaf").select(
        "root", "leaf", "rank", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, 3, 2**31 - 1), CLOSE, 1)).alias("role"),
        unescape(F.substring_index(t, CLOSE, -1)).alias("text")))
