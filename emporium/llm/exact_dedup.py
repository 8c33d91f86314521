"""Exact duplicates by naming blocks of text with integers.

Each text, without its white space, is cut into blocks of a fixed number of
bytes.  The distinct blocks are sorted and numbered; then each pair of
neighbouring numbers is numbered in the same way, and so on, until one number
is left for each text.  Two texts get the same number if and only if they are
equal, because a number always stands for one content.

Only built-in Spark expressions run here.  The text crosses the network once,
when the distinct blocks are sorted, and Spark merges equal blocks before it
sends them, so a text with millions of copies costs little.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.scratch import ROW, Scratch

WHITE_SPACE = " \t\n\x0b\f\r"
BLOCK_BYTES = 4096


def without_white_space(text: Column) -> Column:
    """`text` without the characters of [\\x20\\x09-\\x0D]; '' for NULL."""
    return reduce(lambda c, ch: F.replace(c, F.lit(ch), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _numbered(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """`distinct` sorted by `keys` within partitions, with a unique `name`."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _block_names(blocks: DataFrame, scratch: Scratch) -> tuple[DataFrame, Column, Column]:
    """Names of the distinct blocks, by a 96-bit stand-in for the block.

    The stand-in keeps the text out of the second shuffle.  It is used only
    after a check that no two named blocks share it; otherwise another seed is
    tried, so equal names always mean equal blocks.
    """
    for seed in count():
        stand_in = F.xxhash64(F.lit(seed), "block"), F.hash(F.lit(seed), "block")
        names = scratch.store(
            _numbered(blocks.select("block").distinct(), ["block"])
            .select(stand_in[0].alias("h1"), stand_in[1].alias("h2"), "name"), f"blocks-{seed}")
        if names.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            return names, *stand_in


def name_texts(spark: SparkSession, docs: DataFrame, text: str = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of the numbered `docs`: ROW, `level` and `name`.

    Texts are equal, white space aside, if and only if both `level` and `name`
    are.  NULL counts as the empty text.
    """
    scratch = Scratch(spark, "exact-dedup")
    body = docs.select(ROW, without_white_space(F.col(text)).cast("binary").alias("body"))
    blocks = (body
              .withColumn("size", F.expr(f"int((greatest(octet_length(body), 1) + {block_bytes - 1}) div {block_bytes})"))
              .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
              .select(ROW, "size", "place",
                      F.substring("body", F.col("place") * block_bytes + 1, F.lit(block_bytes)).alias("block")))
    names, h1, h2 = _block_names(blocks, scratch)
    left = scratch.store(blocks.select(ROW, "size", "place", h1.alias("h1"), h2.alias("h2"))
                         .join(names, ["h1", "h2"]).select(ROW, "size", "place", "name"), "level-0")
    done = []
    for level in count():
        done.append(left.where("size = 1").select(ROW, F.lit(level).alias("level"), "name"))
        left = left.where("size > 1")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, done)
        pairs = left.groupBy(ROW, F.expr("int(place div 2)").alias("place")).agg(
            F.expr("int((max(size) + 1) div 2)").alias("size"),
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"))
        pairs = scratch.store(pairs, f"pairs-{level + 1}")
        names = scratch.store(_numbered(pairs.select("first", "second").distinct(), ["first", "second"]),
                              f"names-{level + 1}")
        left = scratch.store(pairs.join(names, ["first", "second"]).select(ROW, "size", "place", "name"),
                             f"level-{level + 1}")


def find_copies(spark: SparkSession, docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of `docs`, with the row that stays of its group.

    Of equal texts the one with the most code points before white space is
    removed stays, then the smallest id (NULL ids last), then the first row.
    Returns ROW, `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`
    (of the text without white space).  Other columns of `docs` are ignored; an
    empty table gives an empty result.
    """
    scratch = Scratch(spark, "copies")
    docs = scratch.number(docs, doc_id, text)
    named = name_texts(spark, docs, text, block_bytes)
    facts = docs.select(ROW, F.col(doc_id).alias("doc_id"),
                        F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"),
                        F.sha2(without_white_space(F.col(text)).cast("binary"), 256).alias("text_sha256"))
    rows = scratch.store(facts.join(named, ROW), "rows")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col(ROW)))
    groups = (rows.groupBy("level", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
              .select("level", "name", F.col("best.doc_id").alias("keep_id"), F.col(f"best.{ROW}").alias("keep_row"),
                      "group_size"))
    # Stored, so that Spark can deal the rows of a large group to several tasks.
    return rows.join(scratch.store(groups, "groups"), ["level", "name"]).select(
        ROW, "doc_id", "keep_id", "group_size", (F.col(ROW) == F.col("keep_row")).alias("kept"), "text_sha256")
