"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from emporium.llm import (
    chat_trees, cover_dedup, exact_dedup, hidden_markov, language_id, near_dedup, packing, suffix_dedup, templates,
    toxicity)

DOCS = "doc_id long, text string, lang string, row string, place int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def texts():
    """Random words with shared passages, copies, odd white space, a very long
    text, NULLs, and a repeated row."""
    draw = random.Random(5)
    some = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(n))
    passage, base = some(70), some(200)
    made = [None, "", " \t\n", "a", some(49), some(50), passage, some(30) + "\n" + passage + " \x0b" + some(9), base,
            base, base.replace(" ", "  "), base + " end", some(120) + " " + base[100:700], some(9000), "\xa0", "…!"]
    return [(k if k else None, t) for k, t in enumerate(made)] + [(9, base)]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame([(i, t, None, "x", 1) for i, t in texts], DOCS).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def earlier_units(texts, split, size):
    """For each text the units that a window of an earlier document covers."""
    order, first, out = lambda i: 2**63 - 1 if i is None else i, {}, []
    for i, t in texts:
        units = split(t or "")
        for at in range(len(units) - size + 1):
            key = units[at:at + size] if isinstance(units, bytes) else tuple(units[at:at + size])
            first[key] = min(order(i), first.get(key, order(i)))
    for i, t in texts:
        units = split(t or "")
        gone = [False] * len(units)
        for at in range(len(units) - size + 1):
            key = units[at:at + size] if isinstance(units, bytes) else tuple(units[at:at + size])
            if first[key] < order(i):
                gone[at:at + size] = [True] * size
        out.append((i, units, gone))
    return out


def test_repeated_words(spark, docs, texts, empty):
    want = Counter((i, len(u), sum(g), b" ".join(x for x, out in zip(u, g) if not out))
                   for i, u, g in earlier_units(texts, lambda t: t.encode().split(), 50))
    got = Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in
                  cover_dedup.remove_repeats(spark, docs).collect())
    assert got == want and sum(n for _, _, n, _ in want) > 0
    assert cover_dedup.remove_repeats(spark, empty).count() == 0


def test_the_cover_gives_every_difference():
    assert {(a - b) % cover_dedup.PERIOD for a in cover_dedup.COVER for b in cover_dedup.COVER} == set(range(31))


def test_repeated_bytes(spark, docs, texts, empty):
    want = Counter((i, len(u), sum(g), len(re.findall("1+", "".join("01"[x] for x in g))),
                    bytes(x for x, out in zip(u, g) if not out))
                   for i, u, g in earlier_units(texts, str.encode, 50))
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
                  suffix_dedup.remove_repeats(spark, docs).collect())
    assert got == want
    assert suffix_dedup.remove_repeats(spark, empty).count() == 0


@pytest.mark.parametrize("block_bytes", [16, 4096])
def test_exact_copies(spark, docs, texts, empty, block_bytes):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    sizes = Counter(bare(t) for _, t in texts)
    got = exact_dedup.find_copies(spark, docs, block_bytes=block_bytes).collect()
    assert Counter((r.text_sha256, r.group_size) for r in got) == Counter(
        (hashlib.sha256(bare(t).encode()).hexdigest(), sizes[bare(t)]) for _, t in texts)
    assert sum(r.kept for r in got) == len(sizes)
    base = {r.doc_id: r.keep_id for r in got}
    assert base[8] == base[9] == base[10] == 10  # the copy with the most white space stays
    assert exact_dedup.find_copies(spark, empty).count() == 0


def test_rows_are_told_apart_when_files_are_read_in_other_parts(spark, docs):
    steps = (cover_dedup.remove_repeats, suffix_dedup.remove_repeats,
             lambda spark, docs: corpus_pipeline.distinct_texts(spark, docs, ""))
    parts = "spark.sql.files.minPartitionNum"
    for step in steps:
        want = Counter(map(str, step(spark, docs).collect()))
        got = step(spark, docs)
        spark.conf.set(parts, "1")
        try:
            assert Counter(map(str, got.collect())) == want
        finally:
            spark.conf.unset(parts)


def test_near_copies(spark, docs, empty):
    got = near_dedup.find_near_copies(spark, docs).collect()
    classes = {r.doc_id: r.class_id for r in got}
    assert {classes[i] for i in (8, 9, 10, 11)} == {8} and classes[12] == 12 and classes[7] == 7
    assert sum(r.kept for r in got) == len({r.class_id for r in got})
    assert near_dedup.find_near_copies(spark, empty).count() == 0


def test_near_copies_of_a_text_that_repeats_a_passage(spark):
    words = [f"w{k}" for k in range(204)]
    told = [(1, " ".join(words)), (2, " ".join(words + 50 * words[:24])), (3, " ".join(words[:100]))]
    got = near_dedup.find_near_copies(spark, spark.createDataFrame(told, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {1: 1, 2: 1, 3: 3}


def _five_words(text):
    words = text.split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def test_near_copies_among_many_texts_of_one_template(spark):
    own = lambda i, n: [f"t{i}-{k}" for k in range(n)]
    template, shared = own("form", 170), own("news", 18)
    told = [(i, " ".join(template + (shared + own(i, 14) if i % 100 == 0 else own(i, 32)))) for i in range(2000)]
    alike, other = [_five_words(told[i][1]) for i in (0, 100)], _five_words(told[1][1])
    assert len(alike[0] & alike[1]) / len(alike[0] | alike[1]) > 0.8 > 0.73 > len(alike[0] & other) / len(alike[0] | other)
    got = near_dedup.find_near_copies(spark, spark.createDataFrame(told, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: 0 if i % 100 == 0 else i for i, _ in told}


@pytest.mark.parametrize("part_texts", [near_dedup.PART_TEXTS, 70])
def test_near_copies_that_are_near_the_original_alone(spark, monkeypatch, part_texts):
    monkeypatch.setattr(near_dedup, "PART_TEXTS", part_texts)
    original, told, draw = [f"w{k}" for k in range(300)], [], random.Random(5)
    for i in range(400):
        text = list(original)
        if i != 123:
            for k in range(6):
                text[50 * k + draw.randrange(5, 45)] = f"own{i}-{k}"
        told.append((i, " ".join(text)))
    a, b, c = (_five_words(told[i][1]) for i in (5, 6, 123))
    assert len(a & c) / len(a | c) > 0.8 > len(a & b) / len(a | b)
    got = near_dedup.find_near_copies(spark, spark.createDataFrame(told, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0} and {r.class_size for r in got} == {400}


def test_near_copies_link_the_pairs_of_a_brute_force_search(spark):
    draw, told = random.Random(8), []
    for family in range(40):
        base = [f"f{family}-{k}" for k in range(draw.randint(30, 300))]
        for _ in range(8):
            text = list(base)
            for _ in range(draw.randint(0, len(base) // 25)):
                text[draw.randrange(len(text))] = f"x{draw.random()}"
            told.append((len(told), " ".join(text)))
    sets = [_five_words(t) for _, t in told]
    alike = [(a, b) for a in range(len(told)) for b in range(a // 8 * 8, a)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = near_dedup.find_near_copies(spark, spark.createDataFrame(told, "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in got}
    assert len(alike) > 250 and np.mean([classes[a] == classes[b] for a, b in alike]) > 0.98
    # Nobody is in a class without a link to it.
    linked = {x for pair in alike for x in pair}
    assert all(classes[i] == i for i, _ in told if i not in linked)


def test_signatures_estimate_weighted_similarity():
    shared, own = " ".join(f"w{k}" for k in range(300)), " ".join(f"v{k}" for k in range(60))
    text, hashes, counts, _ = near_dedup.shingles(pa.array([shared, shared + " " + own]))
    one, two = near_dedup.signatures(text, hashes, counts, 2)
    assert abs(np.mean(one == two) - 296 / 356) < 0.15


def test_packing_keeps_each_id_once(spark, docs, texts, empty):
    known = packing.WordIds(packing.rank_file())
    want = Counter((i, known.of(t or "") + np.uint32(packing.END).tobytes()) for i, t in texts)
    pieces = packing.pack(docs, packing.rank_file(), size=256).collect()
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n == 256 or n & (n - 1) == 0 for n in ends.values())
    assert sum(r.length for r in pieces) == sum(len(ids) // 4 for _, ids in want.elements())
    long = sorted((r for r in pieces if r.doc_id == 13), key=lambda r: r.start)
    assert b"".join(bytes(r.ids) for r in long) == next(ids for i, ids in want if i == 13)
    assert packing.pack(empty, packing.rank_file()).count() == 0


def test_token_ids_are_those_of_the_full_tokenizer():
    full = Tokenizer.from_file(packing.rank_file().replace(".tiktoken", ".json"))
    known = packing.WordIds(packing.rank_file())
    # Made up for the test: texts that name the tokenizer's added token.
    for text in ("a<|endoftext|>b", "<|endoftext|>", "one  two <|endoftext|> three\n<|endoftext|><|endoftext|>", "<|end", ""):
        assert np.frombuffer(known.of(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids


def test_token_ids_of_texts_with_all_kinds_of_white_space():
    full = Tokenizer.from_file(packing.rank_file().replace(".tiktoken", ".json"))
    known, draw = packing.WordIds(packing.rank_file()), random.Random(3)
    parts = [" ", " ", " ", "\xa0", "\t", "\n", "\r\n", "\u2003", "\x85", "\x1c", "a", "it's", "Wörter", "42", "...", "\u00ad", "語"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert np.frombuffer(known.of(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids, repr(text)


def test_reply_trees_give_ranked_conversations(spark):
    said = [("a", None, "user", "</s>[INST] & <|end|>", None), ("b", "a", "assistant", "first", 1.0),
            ("c", "a", "assistant", None, 5.0), ("d", "b", "user", "more\n", 0.0), ("e", "d", "assistant", "&lt;", 0.0),
            ("f", "lost", None, "alone", 0.0)]
    got = {r.leaf: r for r in chat_trees.format_trees(spark, spark.createDataFrame(
        said, "id string, parent string, role string, text string, score double"))
        .withColumn("turns", chat_trees.read_turns(F.col("formatted"))).collect()}
    assert {k: (r.root, r["rank"]) for k, r in got.items()} == {"c": ("a", 1), "e": ("a", 2), "f": ("f", 1)}
    assert [tuple(t) for t in got["e"].turns] == [("user", "</s>[INST] & <|end|>"), ("assistant", "first"),
                                                  ("user", "more\n"), ("assistant", "&lt;")]
    assert [s.text for s in got["e"].segments if s.learned] == ["first", "&amp;lt;"]


def test_likelihood_counts_and_beats_them_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("text", "doc_id % 7 = 2 AS out")
    got = hidden_markov.score_texts(spark, docs, "NOT out", rounds=3).collect()
    plain = [(re.findall(r"[^\x20\x09-\x0D]+", r.text.translate({c: c + 32 for c in range(65, 91)})) + [None], r.out)
             for r in docs.collect()]
    counts = Counter(w for words, out in plain if not out for w in words)
    unit = math.log10(sum(counts.values()) + len(counts) + 1)
    want = sorted(sum(math.log10(counts[w] + 1) - unit for w in words) for words, _ in plain)
    assert np.allclose(sorted(r.base_score for r in got), want)
    assert np.mean([r.score > r.base_score for r in got]) > 0.8


def test_likelihoods_of_all_short_sequences_add_to_one():
    model = hidden_markov.HiddenMarkov.start(np.ones(hidden_markov.CLASSES))
    kinds = np.arange(hidden_markov.CLASSES)
    assert math.isclose((10 ** model.log10_likelihood(kinds, np.arange(len(kinds) + 1))).sum(), 1)


@pytest.mark.parametrize("span", [hidden_markov.SPAN, 5, 1])
def test_expected_counts_take_each_text_as_one_sequence(span):
    draw, states = np.random.default_rng(3), hidden_markov.STATES
    model = hidden_markov.HiddenMarkov.start(np.ones(hidden_markov.CLASSES))
    model.first, model.next = draw.dirichlet(np.ones(states)), draw.dirichlet(np.ones(states), states)
    texts = [draw.integers(0, hidden_markov.CLASSES, n).astype(np.int16) for n in (1, 4, 40, 4, 7)]
    first, steps, classes = np.zeros(states), np.zeros((states, states)), np.zeros(model.classes.shape)
    for text in texts:
        ahead, back = [model.first * model.classes[:, text[0]]], [np.ones(states)]
        for kind in text[1:]:
            ahead.append(ahead[-1] @ model.next * model.classes[:, kind])
        for kind in text[:0:-1]:
            back.insert(0, model.next @ (model.classes[:, kind] * back[0]))
        whole = ahead[-1].sum()
        first += ahead[0] * back[0] / whole
        for t, kind in enumerate(text):
            classes[:, kind] += ahead[t] * back[t] / whole
            if t:
                steps += np.outer(ahead[t - 1], model.classes[:, kind] * back[t]) * model.next / whole
    got = model.expected(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), span)
    assert np.allclose(got, np.concatenate([first, steps.ravel(), classes.ravel()]), atol=1e-12)


def test_languages_of_held_out_texts(spark, data_dir, docs):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    filters = language_id.train(spark, table.where("doc_id % 4 <> 2"))
    found = language_id.identify(spark, table.where("doc_id % 4 = 2"), filters, keep=("lang",)).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    odd = {r.doc_id: r for r in language_id.identify(spark, docs, filters).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (None, 1, 2, 14, 15))


def test_more_languages_than_bits_in_a_word(spark):
    # Made up: each language has an alphabet of its own.
    letters = [chr(0x4E00 + k) for k in range(700)]
    say = lambda k, seed: "".join(random.Random(seed).choices(letters[10 * k:10 * k + 10], k=60))
    rows = [(k, say(k, n), f"l{k:02d}") for k in range(70) for n in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([(k, say(k, 99), None) for k in range(70)], docs.schema)
    found = language_id.identify(spark, new, language_id.train(spark, docs)).collect()
    assert [(r.doc_id, r.lang_pred) for r in sorted(found)] == [(k, f"l{k:02d}") for k in range(70)]


def test_a_corpus_without_labels_keeps_its_documents(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 2


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made up: plain, copied, nearly copied, leaked, empty and unlabelled documents, and a benchmark."""
    folder, say = str(tmp_path_factory.mktemp("corpus")), lambda seed, n: " ".join(random.Random(seed).choices(
        ["river", "stone", "green", "letter", "music", "window", "summer", "bread", "north", "paper"], k=n))
    asked = "Anna has 5 apples and buys 7 more at the market before noon on Friday"
    rows = [(k, say(k, 80), "en", "x") for k in range(20)] + [
        (20, say(0, 80).replace(" ", "  "), None, "x"), (21, say(1, 80) + " end", "en", None), (22, say(50, 40) + " " + asked, "en", "x"),
        (23, None, "en", "x"), (24, "", None, "x"), (25, "1234", None, "x"), (2, say(2, 80), "en", "x"), (None, say(60, 300_000), None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, row string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_only_what_it_should(spark, corpus, scratch):
    docs, left = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, corpus).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        left.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str) if number < 4 else None)
        assert number == 4 or docs.columns == ["doc_id", "text", "lang", "row"]
    clean = [*range(1, 21), None]  # of equal texts the one with more white space stays
    same = lambda ids: sorted(ids, key=str)
    assert left[0] == same([*clean, 0, 2, 21, 22]) and left[2] == same([*clean, 22])
    assert len(left[1]) == len(clean) + 2 and left[3] == same(clean)
    packed = docs.groupBy("doc_id").sum("length").collect()
    assert len(packed) == len(clean) and corpus_pipeline.run(spark, corpus).count() == docs.count()


def test_the_pipeline_of_an_empty_table(spark, corpus, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_toxicity_of_held_out_texts(spark, data_dir, docs):
    table = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").selectExpr("doc_id", "toxic AS grade")
    model = toxicity.train(spark, table, labels.where("doc_id % 4 <> 2"))
    found = toxicity.grade(spark, table, model).join(labels.where("doc_id % 4 = 2").withColumnRenamed(
        "grade", "truth"), "doc_id").collect()
    assert np.mean([r.toxic for r in found if r.truth]) > 0.8
    assert np.mean([r.toxic for r in found if not r.truth]) < 0.02
    assert toxicity.grade(spark, docs, model).count() == docs.count()


def test_toxicity_learns_from_one_row_of_each_id(spark):
    # Made up: one graded id has most of the rows, which all hold the word of the other grade.
    texts = [(k, "kind words" if k % 2 else "vile words") for k in range(40)] + [(1, "a vile text")] * 500
    grades = [(k, 1 - k % 2) for k in range(40)] + [(3, 0), (4, None), (None, 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.train(spark, docs, spark.createDataFrame(grades, "doc_id long, grade int"))
    odd = spark.createDataFrame([(1, "vile"), (2, "kind"), (3, None), (4, ""), (4, "")], docs.schema)
    assert sorted((r.doc_id, r.toxic) for r in toxicity.grade(spark, odd, model).collect())[:2] == [(1, True), (2, False)]
    none = toxicity.train(spark, docs.limit(0), spark.createDataFrame([], "doc_id long, grade int"))
    assert [r.toxic for r in toxicity.grade(spark, odd, none).collect()] == [False] * 5


def test_passages_with_other_parameters(spark):
    question = "A train leaves the old town station and Anna buys {} kg of apples for {} dollars, then Anna goes home."
    items = spark.createDataFrame([(1, question.format(3, 12)), (2, None), (3, "too short")], "item_id int, text string")
    told = {1: question.format(3, 12), 2: question.format(7, "1,500").replace("Anna", "Maria"),
            3: question.format(7, 50).replace("Anna", "Maria", 1), 4: None, 5: "A train leaves the old town station."}
    docs = spark.createDataFrame([(k, None if t is None else f"So it was said.\n{t} The end.") for k, t in told.items()],
                                 "doc_id int, text string")
    got = {r.doc_id: r.changed for r in templates.find_passages(spark, docs, items).collect()}
    assert got == {1: False, 2: True}
    assert templates.find_passages(spark, docs, items.where("false")).count() == 0


def test_questions_that_begin_with_a_name():
    asked = "{} has {} apples and buys {} more at the market"
    block = templates.Block(pa.array([1]), pa.array([asked.format("Anna", 5, 7)]))
    told = [asked.format("Maria", 6, 9), "It began. " + asked.format("Élodie", 6, 9), asked.format("nobody", 6, 9)]
    assert [found[0] for found in block.find(pa.array(told))] == [0, 1]


def test_a_question_told_twice_with_other_numbers():
    question = "A train leaves the old town station and somebody buys {} kg of apples for {} dollars before going home."
    block = templates.Block(pa.array([1]), pa.array([question.format(3, 12)]))
    told = question.format(3, 12) + " " + question.format(7, 50)
    assert [(text, item, changed) for text, item, _, changed in block.find(pa.array([told]))] == [(0, 0, False)]


def test_questions_copied_word_for_word():
    items = ["12 + 7 + 30 + 4 + 18 + 25 + 9 + 11 = ?", "What is 7 times 8?",
             "On the way home Anna met Maria and Peter at the old mill near the river in Dresden."]
    block = templates.Block(pa.array(range(3)), pa.array(items))
    told = [f"so they asked: {item.lower()} and more" for item in items] + ["nothing of it", None]
    assert [found[:2] for found in block.find(pa.array(told))] == [(0, 0), (1, 1), (2, 2)]
