"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of the byte n-grams that are common in it.
The filters lie side by side: a slot holds one bit for each language, in as many
words of 64 bits as they need, so the slots of an n-gram give at once all languages that contain it.  A text's n-grams
vote for these languages; the votes that a filter of that fullness gives by
chance are taken off, and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.flat import NOT_LETTERS, flatten, mix, pieces
from emporium.llm.scratch import Scratch
from emporium.llm.tasks import map_batches

GRAM_BYTES = 4
SLOTS_PER_GRAM = 3
#: Least share of a language's n-grams that one must have to enter its filter.
#: It bounds a filter to 1 / MIN_SHARE n-grams, however large the corpus is.
MIN_SHARE = 2e-5
PIECE_BYTES = 4 << 20
UNKNOWN = "und"


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text, and where each text's n-grams begin, with the
    end last.  Runs of other characters than letters become one or two spaces."""
    data, offsets = flatten(column)
    letters = np.zeros(len(data) + 2, bool)
    letters[1:-1] = ~NOT_LETTERS[data]
    kept = letters[1:-1] | letters[:-2] | letters[2:]
    data = np.where(letters[1:-1], data, 0x20)[kept].astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(kept)])[offsets]
    n = max(0, len(data) - GRAM_BYTES + 1)
    grams = np.zeros(n, np.uint32)
    for k in range(GRAM_BYTES):
        grams = (grams << np.uint32(8)) | data[k:k + n]
    inside = np.ones(n, bool)  # not those that run into the next text
    for k in range(1, GRAM_BYTES):
        at = starts - k
        inside[at[(at >= 0) & (at < n)]] = False
    # A text shorter than an n-gram lies wholly in the part cut off.
    return grams[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(starts, n)]


def _readable(text: str):
    """Lower-case text between spaces, so that words at its ends look as others."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" "))


@dataclass
class LanguageFilters:
    """A trained model: `slots` holds a bit for each of `languages`, 64 of them
    in each row."""

    languages: list[str]
    slots: np.ndarray

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        once = mix(grams.astype(np.uint64))
        for k in range(SLOTS_PER_GRAM):
            yield (once >> np.uint64(21 * k)) % np.uint64(self.slots.shape[1])

    def add(self, language: int, grams: np.ndarray) -> None:
        for places in self._places(grams):
            self.slots[language // 64, places] |= np.uint64(1 << language % 64)

    def shares(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams it contains, less
        those expected by chance."""
        found = np.full((len(self.slots), len(grams)), ~np.uint64(0))
        for places in self._places(grams):
            found &= self.slots[:, places]
        out = np.zeros((len(starts) - 1, len(self.languages)))
        total = np.maximum(np.diff(starts), 1)
        for k in range(len(self.languages)):
            row, bit = k // 64, np.uint64(k % 64)
            chance = np.mean((self.slots[row] >> bit) & np.uint64(1)) ** SLOTS_PER_GRAM
            votes = np.concatenate([[0], np.cumsum((found[row] >> bit) & np.uint64(1))])
            out[:, k] = np.maximum(0, (np.diff(votes[starts].astype(np.int64)) / total - chance) / (1 - chance))
        return out


def train(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Filters of all languages in column `lang`, from the n-grams of all rows
    whose `lang` is not NULL.  The model grows with the number of languages."""
    docs = docs.where(F.col(lang).isNotNull())
    languages = [r[0] for r in docs.select(F.col(lang)).distinct().orderBy(lang).collect()]
    number = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            grams, starts = _grams(piece["text"])
            spoken = np.array([number[x] for x in piece["lang"].to_pylist()], np.uint64)
            keys, n = np.unique(np.repeat(spoken << np.uint64(32), np.diff(starts)) | grams, return_counts=True)
            yield pa.record_batch({"gram": keys.astype(np.int64), "n": n})

    counted = (docs.select(_readable(text).alias("text"), F.col(lang).alias("lang"))
               .transform(map_batches, count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
               .withColumn("language", F.shiftright("gram", 32).cast("int")))
    counted = Scratch(spark, "languages").store(counted, "grams")
    totals = counted.groupBy("language").agg(F.sum("n").alias("total"))
    common = counted.join(F.broadcast(totals), "language").where(F.col("n") >= F.col("total") * MIN_SHARE)
    common = common.select("gram").toPandas()["gram"].to_numpy(np.uint64)
    filters = LanguageFilters(languages, np.zeros((-(-len(languages) // 64), 1 << max(10, (8 * len(common)).bit_length())), np.uint64))
    for k in range(len(languages)):
        filters.add(k, common[common >> np.uint64(32) == k] & np.uint64(0xFFFFFFFF))
    return filters


def identify(spark: SparkSession, docs: DataFrame, filters: LanguageFilters, text: str = "text",
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of each row of `docs`, with `lang_pred` and `score`.

    `score` is the winner's part, 0 to 1, of the shares of all languages.  A
    text that is NULL or has no letter is `und` with score 0; one with letters
    but no known n-gram gets the first language with score 0.
    """
    model = spark.sparkContext.broadcast(filters)
    named = [F.col(c).alias(f"keep_{k}") for k, c in enumerate(keep)]
    rows = docs.select(*named, _readable(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    fields = ", ".join(f"keep_{k} {rows.schema[f'keep_{k}'].dataType.simpleString()}" for k in range(len(keep)))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.value.languages, UNKNOWN], object)
        for piece in pieces(batches, "text", PIECE_BYTES):
            shares = model.value.shares(*_grams(piece["text"]))
            known = piece["lettered"].to_numpy(zero_copy_only=False) & (shares.shape[1] > 0)
            shares = np.column_stack([shares, np.zeros(len(shares))])
            best = np.where(known, shares[:, :-1].argmax(1) if shares.shape[1] > 1 else 0, len(names) - 1)
            score = shares.max(1) / np.maximum(shares.sum(1), 1e-9) * known
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:len(keep)], pa.array(names[best], pa.string()), pa.array(score)],
                [*piece.schema.names[:len(keep)], "lang_pred", "score"])

    found = rows.transform(map_batches, decide, f"{fields}, lang_pred string, score double")
    return found.select(*[F.col(f"keep_{k}").alias(c) for k, c in enumerate(keep)], "lang_pred", "score")
