"""Language identification by error-correcting output codes.

Each language gets a codeword.  For each bit a binary classifier over hashed
byte trigrams tells the languages with a 1 from those with a 0.  A text takes
the language whose codeword costs least under the weighted losses of all bits,
so a few wrong bits don't change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import held_out, text_chunks
from cohortkit.sources.tables import read_table

# Trigrams are hashed to so many features.
FEATURES = 1 << 14
# The documents of each language that teach the classifiers, about; all of them
# when fewer, so that no rare language is left out.
TRAINING_ROWS = 20_000
# A text whose two best languages differ less than this in score is ambiguous.
AMBIGUOUS = 0.2
UNKNOWN = "und"
# Scale of a bit's margin, the mean log ratio of a text's trigrams; short texts
# have smaller ones.
EVIDENCE = 6.0


def trigram_counts(texts: Sequence[bytes]) -> np.ndarray:
    """One row of hashed trigram counts per lower-cased text."""
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(counts, texts):
        buf = np.frombuffer(b" " + text.decode("utf-8", "replace").lower().encode() + b" ", np.uint8).astype(np.uint32)
        codes = (buf[:-2] << 16 | buf[1:-1] << 8 | buf[2:]) * np.uint32(2654435761) >> np.uint32(18)
        row += np.bincount(codes, minlength=FEATURES)
    return counts


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: rows of a Hadamard matrix at least
    twice as large, any two of which differ in half their places."""
    h = np.ones((1, 1))
    while len(h) < 2 * max(languages, 2):
        h = np.block([[h, h], [h, -h]])
    code = h[1 : languages + 1, 1:]
    return code[:, np.abs(code.sum(axis=0)) < languages]


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lo, hi, texts in text_chunks(batch.column("text"), 1 << 18):
            for lang, text in zip(langs[lo:hi], texts):
                sums[lang] = sums.get(lang, 0) + trigram_counts([text])[0].astype(np.float64)
    for lang, total in sums.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])], ["lang", "feature", "n"])


def train(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, codewords, weights): one column of weights per bit.

    A bit's weights are the log ratios of trigram rates, each language
    counting alike, so a language with many documents doesn't sway them.
    What reaches the driver is one count per language and feature.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    shares = usable.groupBy("lang").agg((F.lit(TRAINING_ROWS) / F.count("*")).alias("share"))
    rows = usable.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", "text")
    counted = rows.mapInArrow(_sum_by_language, "lang string, feature int, n double").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    rates = np.zeros((len(languages), FEATURES))
    rates[counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counted["feature"].to_numpy(int)] = counted["n"]
    rates = (rates + 0.5) / (rates + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = code > 0, code < 0
    weights = np.log((ones.T @ rates) / ones.sum(axis=0)[:, None]) - np.log((zeros.T @ rates) / zeros.sum(axis=0)[:, None]) if len(languages) > 1 else np.zeros((0, FEATURES))
    return languages, code, weights.T.astype(np.float32)


def decode(margins: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A probability per text and language from the margins of all bits.

    A bit's logistic loss is weighted by how far its margins reach, so bits
    that hardly tell the languages apart hardly count."""
    size = np.minimum(np.abs(margins), 8.0)
    losses = (size[:, None, :] * np.logaddexp(0, -margins[:, None, :] * code[None])).sum(axis=2)
    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return odds / odds.sum(axis=1, keepdims=True)


def _predict(languages: list[str], code: np.ndarray, weights: np.ndarray):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [np.zeros((0, len(languages)))]
            for _, _, texts in text_chunks(batch.column("text"), 1 << 17):
                for i in range(0, len(texts), 64):
                    counts = trigram_counts(texts[i : i + 64])
                    chances.append(decode(EVIDENCE * (counts @ weights) / (counts.sum(axis=1, keepdims=True) + 20), code))
            chance = np.vstack(chances)
            best = chance.argmax(axis=1)
            top = np.sort(chance, axis=1)[:, ::-1]
            doubtful = top[:, 0] - top[:, 1] < AMBIGUOUS if len(languages) > 1 else np.zeros(len(top), bool)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([languages[i] for i in best], pa.string()), pa.array(top[:, 0]), pa.array(doubtful), batch.column("lettered")], ["doc_id", "best", "score", "ambiguous", "lettered"])

    return predict


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and ambiguous for each document.

    Learned from documents with a language outside the held-out fifth.  A
    text that is NULL or has no letter, and any text where nothing could be
    learned, is ``und`` with score 0.
    """
    languages, code, weights = train(docs)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not languages:
        return docs.select("doc_id", held_out().alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    found = docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(_predict(languages, code, weights), "doc_id long, best string, score double, ambiguous boolean, lettered boolean")
    known = F.col("lettered")
    return found.select(
        "doc_id", held_out().alias("held_out"), F.when(known, F.col("best")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"), (F.col("ambiguous") | ~known).alias("ambiguous"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))
