"""A hidden Markov language model over word classes.

Hidden states emit classes of words; a class, the ending of the word, emits the
word by its count.  So the tables that training passes around have a fixed
size, while the counts of words grow with the corpus and stay in a table.

Training repeats Baum-Welch steps over the stored classes of all training texts,
each text as one sequence: each task adds up expected counts, and Spark adds up those of the tasks.  Scoring runs the scaled
forward recursion over each whole text, so the score is the exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.flat import LOWER, WHITE_SPACE, RangeHashes, flatten, mix, pieces, words
from emporium.llm.scratch import ROW, Scratch
from emporium.llm.tasks import map_batches

STATES = 8
CLASSES = 4096
ENDING = 3
ROUNDS = 6
#: Tokens that a Baum-Welch step holds the states of at once.
SPAN = 1 << 19
#: A word is common if it makes up at least this share of all tokens.  There are
#: at most 1 / COMMON_SHARE such words, and every task gets their counts.
COMMON_SHARE = 2e-5
PIECE_BYTES = 4 << 20
_ONES = np.ones(STATES)
#: The word that ends each text; it is the only one of class 0.
END = 0


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each token, and where each text's tokens begin, with the end
    last.  Tokens are lower-case words between white space and one END for each
    text.  The last 12 bits of a key are the token's class."""
    data, offsets = flatten(column)
    data = LOWER[data]
    begins, ends, first = words(data, offsets, WHITE_SPACE)
    hashes = RangeHashes(data)
    kind = hashes.of(np.maximum(begins, ends - ENDING), ends) % np.uint64(CLASSES - 1) + np.uint64(1)
    keys = hashes.of(begins, ends) & ~np.uint64(CLASSES - 1) | kind
    return np.insert(keys, first[1:], END), first + np.arange(len(first))


@dataclass
class HiddenMarkov:
    """Chances of the `first` state, of the `next` one, and of `classes`."""

    first: np.ndarray
    next: np.ndarray
    classes: np.ndarray

    @classmethod
    def start(cls, class_counts: np.ndarray) -> HiddenMarkov:
        """States that differ from the class counts by fixed random factors."""
        draw = np.random.default_rng(1)
        classes = (class_counts + 1) * draw.gamma(1.0, size=(STATES, CLASSES))
        stay = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), stay, classes / classes.sum(1, keepdims=True))

    def _ahead(self, kinds: np.ndarray, running: list[int], state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The chances of the states given all tokens so far, what each token
        adds to them, and the chances of the states that come next.

        `kinds` has the tokens of the first step of all sequences, then those of
        the second, and so on; `running` says how many each step has.
        """
        emit = np.ascontiguousarray(self.classes.T).take(kinds, 0)
        ahead, scale, end = np.empty_like(emit), np.empty(len(kinds)), 0
        for n in running:
            begin, end = end, end + n
            here = np.multiply(state[:n], emit[begin:end], out=ahead[begin:end])
            here *= np.divide(1, here @ _ONES, out=scale[begin:end])[:, None]
            state = here @ self.next
        emit *= scale[:, None]
        return ahead, emit, state

    def expected(self, kinds: np.ndarray, starts: np.ndarray, span: int = SPAN) -> np.ndarray:
        """Expected counts of first states, of steps between states and of
        classes in states, as one flat array.  Each text is one sequence.

        All texts go forward together.  A span of steps with about `span` tokens
        is held at a time, so a long text needs no more memory than short ones:
        the states before each span are kept, and its steps are done again on
        the way back.
        """
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = starts[:-1][order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "left")  # the last is 0
        tokens = np.concatenate([[0], np.cumsum(running)])
        cuts = np.unique([0, *np.searchsorted(tokens, np.arange(span, tokens[-1], span)), lengths[0]])
        running = running.tolist()

        def read(begin: int, end: int) -> np.ndarray:
            step = np.repeat(np.arange(begin, end), running[begin:end])
            return kinds[begins[np.arange(len(step)) - (tokens[step] - tokens[begin])] + step]

        entering = [np.broadcast_to(self.first, (len(order), STATES))]
        for begin, end in zip(cuts[:-2], cuts[1:]):
            entering.append(self._ahead(read(begin, end), running[begin:end], entering[-1])[2])
        steps, classes, onward = np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES)), np.zeros((0, STATES))
        previous = np.ascontiguousarray(self.next.T)
        for begin, end, state in reversed(list(zip(cuts, cuts[1:], entering))):
            here = read(begin, end)
            ahead, emit, _ = self._ahead(here, running[begin:end], state)
            back, stop = np.ones_like(ahead), len(here)
            for t in reversed(range(begin, end)):
                start, going_on = stop - running[t], stop - running[t] + running[t + 1]
                steps += ahead[start:going_on].T @ onward
                np.matmul(onward, previous, out=back[start:going_on])
                onward = np.multiply(emit[start:stop], back[start:stop], out=emit[start:stop])
                stop = start
            ahead *= back  # from here on the chance given the whole text
            classes += [np.bincount(here, ahead[:, k], CLASSES) for k in range(STATES)]
        return np.concatenate([ahead[:running[0]].sum(0), (steps * self.next).ravel(), classes.ravel()])

    @classmethod
    def from_counts(cls, counts: np.ndarray, class_counts: np.ndarray) -> HiddenMarkov:
        """The likeliest model for expected counts; the class counts, with the
        weight of a few tokens for each class, keep unseen classes possible."""
        first, steps, classes = np.split(counts, [STATES, STATES + STATES**2])
        steps = steps.reshape(STATES, STATES) + 0.1
        classes = classes.reshape(STATES, CLASSES) + 10 * (class_counts + 1) / (class_counts + 1).mean() / CLASSES
        return cls((first + 0.1) / (first + 0.1).sum(), steps / steps.sum(1, keepdims=True),
                   classes / classes.sum(1, keepdims=True))

    def log10_likelihood(self, kinds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Of the class sequence of each text, by the scaled forward recursion."""
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = starts[:-1][order], lengths[order]
        total = np.zeros(len(order))
        state = np.broadcast_to(self.first, (len(order), STATES))
        running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        emit = np.ascontiguousarray(self.classes.T)
        for t, n in enumerate(running):
            state = (state[:n] @ self.next if t else state[:n]) * emit[kinds[begins[:n] + t]]
            scale = state @ _ONES
            total[:n] += np.log10(scale)
            state = state / scale[:, None]
        out = np.empty(len(order))
        out[order] = total
        return out


def score_texts(spark: SparkSession, docs: DataFrame, training: str, rounds: int = ROUNDS) -> DataFrame:
    """Log10 likelihoods of all texts of `docs` under a model of some of them.

    `docs` has `doc_id` and `text` (NULL counts as empty); the texts where the
    SQL condition `training` is true train the model.  Returns for each row
    ROW, `n_tokens`, `n_known` (tokens that the training texts hold),
    `train_tokens`, `base_score` (each token by its own count plus one) and
    `score` (the hidden Markov model).  Without training texts every token is
    as unlikely as the first one unseen.
    """
    scratch = Scratch(spark, "hidden-markov")
    docs = scratch.number(docs)
    taught = docs.where(training).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            keys, n = np.unique(_tokens(piece["text"])[0], return_counts=True)
            yield pa.record_batch({"word": keys.view(np.int64), "n": n})

    counted = taught.transform(map_batches, count, "word long, n long")
    counts = scratch.store(counted.groupBy("word").agg(F.sum("n").alias("n")), "counts")
    by_class = (counts.groupBy((F.col("word").bitwiseAND(CLASSES - 1)).alias("class"))
                .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas())
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    class_tokens[by_class["class"]], class_words[by_class["class"]] = by_class["n"], by_class["words"]
    train_tokens, vocabulary = int(class_tokens.sum()), int(class_words.sum())

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            keys, starts = _tokens(piece["text"])
            kinds = (keys % np.uint64(CLASSES)).astype(np.int16)
            bounds = (2 * starts).astype(np.int64)
            yield pa.record_batch({"classes": pa.Array.from_buffers(
                pa.large_binary(), len(piece), [None, pa.py_buffer(bounds), pa.py_buffer(kinds)]).cast(pa.binary())})

    # Texts of like length lie together, so that all sequences of a step end at about the same time.
    taught = taught.transform(map_batches, classify, "classes binary")
    taught = scratch.store(taught.sortWithinPartitions(F.length("classes")), "classes")
    model = HiddenMarkov.start(class_tokens)
    for _ in range(rounds if train_tokens else 0):
        sent = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            total = 0
            for piece in pieces(batches, "classes", 2 * SPAN):
                data, offsets = flatten(piece["classes"])
                total = total + sent.value.expected(data.view(np.int16), offsets // 2)
            if not np.isscalar(total):
                yield pa.record_batch({"place": np.arange(len(total)), "n": total})

        summed = (taught.transform(map_batches, expect, "place long, n double").groupBy("place")
                  .agg(F.sum("n").alias("n")).toPandas())
        expected = np.zeros(STATES * (1 + STATES + CLASSES))
        expected[summed["place"]] = summed["n"]
        model = HiddenMarkov.from_counts(expected, class_tokens)

    scratch.drop("classes")

    common = counts.where(F.col("n") >= COMMON_SHARE * train_tokens).toPandas()
    words_, n_ = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.float64)
    order = np.argsort(words_)
    # A token's chance in its class: its count plus one, where one more word is unseen.
    within = np.log10(class_tokens + class_words + 1)
    known = spark.sparkContext.broadcast((model, words_[order], np.log10(n_ + 1)[order], within))
    rows = docs.select(ROW, "text")

    def split(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys, starts, and for each key whether it is common and where."""
        keys, starts = _tokens(column)
        place = np.minimum(np.searchsorted(known.value[1], keys), max(0, len(known.value[1]) - 1))
        return keys, starts, known.value[1][place] == keys if len(known.value[1]) else np.zeros(len(keys), bool), place

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _, logs, within = known.value
        for piece in pieces(batches, "text", PIECE_BYTES):
            keys, starts, is_common, place = split(piece["text"])
            kinds = (keys % np.uint64(CLASSES)).astype(np.int64)
            logs_here = np.where(is_common, logs[place] if len(logs) else 0, 0)
            sums = lambda x: np.add.reduceat(x, starts[:-1])
            yield pa.record_batch({
                ROW: piece[ROW], "n_tokens": np.diff(starts), "common": sums(is_common.astype(np.int64)),
                "common_logs": sums(logs_here), "states": model.log10_likelihood(kinds, starts) - sums(within[kinds])})

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            keys, starts, is_common, _ = split(piece["text"])
            row = np.repeat(piece[ROW].to_numpy(), np.diff(starts))[~is_common]
            yield pa.record_batch({ROW: row, "word": keys[~is_common].view(np.int64)})

    # Only words outside the common ones are looked up by a join, so no word is hot.
    looked_up = (rows.transform(map_batches, rare, f"{ROW} long, word long").join(counts, "word").groupBy(ROW)
                 .agg(F.count("*").alias("rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    scored = rows.transform(map_batches, forward,
                            f"{ROW} long, n_tokens long, common long, common_logs double, states double")
    logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    unit = float(np.log10(train_tokens + vocabulary + 1))
    return scored.join(looked_up, ROW, "left").select(
        ROW, "n_tokens", (F.col("common") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * unit).alias("base_score"),
        (logs + F.col("states")).alias("score"))
