"""Spelling variants against brute force."""

import random
from collections import Counter

from emporium.llm.spelling import group_variants, near_words, read_words


def _edits(a, b):
    """The fewest inserted, deleted and replaced letters between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_pair_one_edit_apart_is_found(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abcdé\U0001d4b6") for _ in range(rng.randint(2, 7))) for _ in range(900)}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    found = [tuple(r) for r in near_words(table).collect()]
    wanted = {(a, b, len(b)) for a in words for b in words if abs(len(a) - len(b)) < 2 and _edits(a, b) == 1}
    assert len(found) == len(set(found)) and set(found) == wanted


def test_forms_roots_and_ties(spark):
    # Made up: each word is said so many times.
    said = {"colour": 700, "colours": 100, "coloursx": 20, "colourxy": 5, "flavor": 30, "flaver": 6, "flavar": 30,
            "kitten": 5, "bitten": 24, "rarely": 4, "short": 99}
    words = spark.createDataFrame([(w, "x", "y") for w, n in said.items() for _ in range(n)] + [(None, "x", "y")] * 9,
                                  "word string, n string, form string")
    found = {r.word: tuple(r)[1:] for r in group_variants(spark, words).collect()}
    assert found == {
        "colour": (None, "colour", 700, 1, None), "colours": ("colour", "colour", 100, 2, 700),
        "coloursx": ("colours", "colour", 20, 1, 100), "colourxy": (None, "colourxy", 5, 0, None),
        "flavor": (None, "flavor", 30, 2, None), "flavar": (None, "flavar", 30, 2, None),
        "flaver": ("flavar", "flavar", 6, 2, 30), "kitten": (None, "kitten", 5, 1, None),
        "bitten": (None, "bitten", 24, 1, None)}


def test_words_of_odd_texts(spark):
    texts = [(1, "It's ÉTÉ, ÄRGER\nnaïve"), (2, None), (3, ""), (4, "123 -- !"), (5, "x" * (1 << 20) + " y")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts], "doc_id long, text string, word string")
    found = Counter(tuple(r) for r in read_words(docs).collect())
    assert found == Counter([(1, "it"), (1, "s"), (1, "ÉtÉ"), (1, "Ärger"), (1, "naïve"), (5, "x" * (1 << 20)), (5, "y")])


def test_empty_table(spark):
    assert group_variants(spark, spark.createDataFrame([], "word string")).collect() == []


def test_signatures_are_never_broadcast(spark, scratch):
    spark.createDataFrame([("letter", 9), ("leter", 1)], "word string, n long").write.parquet(f"{scratch}/words")
    near = near_words(spark.read.parquet(f"{scratch}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.near, r.near_n) for r in near.collect()} == {("letter", "leter", 1), ("leter", "letter", 9)}
