"""Periodic runs of words against brute force."""

import random

from emporium.llm import queries
from emporium.llm.periodic_runs import find_runs


def _runs(words):
    """(start, length, period) of all runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(12, 2 * period):
                found.setdefault((start, at + period), period)
            at = max(at, start + 1)
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def _kept(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _check(spark, texts):
    """`texts`: pairs of an id and a text; the other columns have names that clash."""
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, runs string, row string")
    found = sorted((r.doc_id or -1, r.n_words, [tuple(x) for x in r.runs], r.kept.decode())
                   for r in find_runs(spark, docs).collect())
    wanted = []
    for i, text in texts:
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = _runs(words)
        wanted.append((i or -1, len(words), runs, _kept(words, runs)))
    assert found == sorted(wanted)


def test_runs_of_all_periods(spark):
    rng = random.Random(2)
    texts = []
    for i in range(60):
        period = rng.randint(1, 70)
        motif = [rng.choice("abcdeé") for _ in range(period)]
        noise = lambda: [rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        texts.append((i, " ".join(noise() + [motif[k % period] for k in range(rng.randint(0, 300))] + noise())))
    _check(spark, texts)


def test_words_with_many_nested_runs(spark):
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    _check(spark, [(1, " ".join(fibonacci[-1])), (2, " ".join(thue_morse[:600])), (3, " ".join("a" * 700))])
    long = spark.createDataFrame([(1, " ".join(thue_morse * 2))], "doc_id long, text string")
    # Only the whole and its runs over the middle repeat; no word is kept twice.
    runs = find_runs(spark, long).first().runs
    assert (0, 8192, 4096) in [tuple(r) for r in runs]


def test_odd_rows(spark):
    twelve = "a b " * 6
    _check(spark, [(1, None), (2, ""), (3, " \t\n"), (4, twelve), (4, twelve), (None, twelve), (5, "a " * 11),
                   (6, "a b " * 12), (7, "\x0bx\x0c" * 12)])


def test_empty_table(spark):
    assert find_runs(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_text_over_a_mebibyte(spark):
    motif = [f"w{i}" for i in range(50_000)]
    text = " ".join(["start", *motif * 4, "end"])
    row = find_runs(spark, spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(text) > 1 << 20 and [tuple(r) for r in row.runs] == [(1, 200_000, 50_000)]
    assert row.kept.decode() == " ".join(["start", *motif, "end"])


def test_longest_run_and_its_exponent(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5 + "y " + "d e " * 7 + "d"), (2, "a b")], "doc_id long, text string")
    first, second = sorted(queries.periodic_words(spark, docs).collect())
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 15, 3, 5000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
