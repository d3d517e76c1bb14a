"""Toxicity scores from a weighted lexicon.

Texts are folded (case, accents, wide letters, look-alikes of other scripts
and digits standing for letters), an Aho-Corasick automaton finds all lexicon terms that begin a word, phrases
listed as exceptions cancel the terms inside them, and the summed weight is
divided by the square root of the word count.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import durable, held_out, text_chunks, training_rows
from cohortkit.sources.tables import read_table

# Letters of other scripts and digits or signs that stand for Latin letters.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
_FOLD = str.maketrans(LOOKALIKES)

# Used with what labels teach, or alone where there are none.  A term counts
# wherever a word begins with it; after a final space, only as a whole word.
BASE_TERMS = {"idiot": 4.0, "moron": 4.0, "scum": 4.0, "worthless": 3.0, "pathetic": 3.0, "disgusting": 3.0, "loser ": 4.0, "stupid": 4.0}
# Harmless phrases that hold a term.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "scum line")

# The labelled documents that teach the lexicon; more would not change it much.
TRAINING_ROWS = 16_000
# Lengths of the word beginnings that may become terms.
STEMS = range(4, 9)
# Evidence a learned term needs (log-likelihood ratio).
MIN_EVIDENCE = 30.0

_WORD = re.compile(r"\w+")
_ACCENTS = re.compile("[\u0300-\u036f]+")


def fold(text: str) -> str:
    """Lower case without accents, with wide letters, look-alike letters and
    digits replaced."""
    if not text.isascii():
        text = _ACCENTS.sub("", unicodedata.normalize("NFKD", text))
    return text.lower().translate(_FOLD)


def automaton(weights: Mapping[str, float], exceptions: Sequence[str] = EXCEPTIONS) -> ahocorasick.Automaton:
    """All terms and exception phrases; a phrase has weight 0."""
    found = ahocorasick.Automaton()
    for term, weight in weights.items():
        found.add_word(term.rstrip(), (len(term.rstrip()), weight, term.endswith(" ")))
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), 0.0, False))
    found.make_automaton()
    return found


def weigh(text: str, terms: ahocorasick.Automaton) -> float:
    """Summed weight of the terms in a folded text over the root of its words.

    Of terms that begin at one place the longest counts; one inside an
    exception phrase doesn't."""
    at: dict[int, tuple[int, float]] = {}
    spared: list[tuple[int, int]] = []
    for end, (size, weight, whole) in terms.iter(text):
        start = end - size + 1
        if start and text[start - 1].isalnum() or whole and text[end + 1 : end + 2].isalnum():
            continue
        if not weight:
            spared.append((start, start + size))
        elif size > at.get(start, (0, 0.0))[0]:
            at[start] = (size, weight)
    total, reach, phrases = 0.0, 0, iter(sorted(spared))
    phrase = next(phrases, None)
    for start, (size, weight) in sorted(at.items()):
        # How far the phrases reach that begin here or earlier.
        while phrase and phrase[0] <= start:
            reach, phrase = max(reach, phrase[1]), next(phrases, None)
        if start + size > reach:
            total += weight
    return total / math.sqrt(text.count(" ") + text.count("\n") + 1) if total > 0 else 0.0


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold a word with each beginning."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = set(_WORD.findall(fold(text)))
            stems = {w[:n] for w in words for n in STEMS if len(w) >= n}
            counts[label > 0].update(stems)
            counts[label > 0][""] += 1
    for label, found in enumerate(counts):
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([label] * len(found), pa.int32()), pa.array(list(found.values()), pa.int64())], ["term", "label", "n"])


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Word beginnings that mark label 1, with log-odds weights.

    ``rows`` are (text, label).  Spark counts documents per beginning and
    keeps those with enough evidence, which takes several documents each, so
    the size of the sample bounds their number.  Of nested beginnings the
    shortest stays unless a longer one is clearly stronger.
    """
    counted = rows.mapInArrow(_count_stems, "term string, label int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("good"))
    sizes = counted.where("term = ''").first()
    if sizes is None or not sizes.bad or not sizes.good:
        return dict(BASE_TERMS)
    share = sizes.bad / (sizes.bad + sizes.good)
    p = F.col("bad") / (F.col("bad") + F.col("good"))
    evidence = 2 * (F.col("bad") * F.log(p / share) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - p) / (1 - share))).otherwise(0))
    weight = F.log((F.col("bad") + 0.5) / sizes.bad) - F.log((F.col("good") + 0.5) / sizes.good)
    strong = counted.where((F.col("term") != "") & (F.col("bad") > 0)).select("term", weight.alias("weight"), evidence.alias("evidence"))
    strong = strong.where(f"weight > 2.5 and evidence > {MIN_EVIDENCE}").select("term", "weight")
    learned: dict[str, float] = {}
    for term, w in sorted(map(tuple, strong.collect()), key=lambda r: (len(r[0]), r[0])):
        if max((learned.get(term[:n], 0.0) for n in STEMS if n < len(term)), default=0.0) < w - 1.0:
            learned[term] = w
    return BASE_TERMS | learned


def _weights(terms: Mapping[str, float], exceptions: Sequence[str], other: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(terms, exceptions)
        for batch in batches:
            weights = [weigh(fold(t.decode("utf-8", "replace")), found) for _, _, texts in text_chunks(batch.column("text")) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(other), pa.array(weights, pa.float64())], [other, "weight"])

    return score


def _cut(weights: np.ndarray, labels: np.ndarray) -> float:
    """The weight that parts the labels with fewest errors, midway between
    the neighbouring weights."""
    order = np.argsort(weights, kind="stable")
    w, bad = weights[order], labels[order] > 0
    errors = np.concatenate(([0], np.cumsum(bad))) + np.concatenate((np.cumsum(~bad[::-1])[::-1], [0]))
    inner = [i for i in range(1, len(w)) if w[i] > w[i - 1]]
    if not inner:
        return 0.25
    best = min(inner, key=lambda i: (errors[i], -w[i]))
    return float(w[best - 1] + w[best]) / 2


def _learn(docs: DataFrame, labels: DataFrame, exceptions: Sequence[str]) -> tuple[dict[str, float], float]:
    """Terms with their weights, and the weight that parts the classes."""
    # Written once, as both steps below read them.
    rows = durable(training_rows(docs, labels, "toxic", TRAINING_ROWS))
    terms = learn_lexicon(rows)
    known = rows.mapInArrow(_weights(terms, exceptions, "label"), "label int, weight double").toPandas()
    return terms, _cut(known["weight"].to_numpy(), known["label"].to_numpy()) if len(known) else 0.25


def toxicity(docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = EXCEPTIONS) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 up).

    Terms and the cut between the classes are learned from labelled documents
    outside the held-out fifth.  NULL, empty and wordless texts score 0.
    Without usable labels the base terms and a fixed cut serve.  Terms inside
    one of the ``exceptions``, folded phrases, don't count.
    """
    terms, cut = _learn(docs, labels, exceptions)
    weighed = docs.select("doc_id", "text").mapInArrow(_weights(terms, exceptions, "doc_id"), "doc_id long, weight double")
    score = F.col("weight") / (F.col("weight") + F.lit(cut))
    return weighed.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def drop_toxic(docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = EXCEPTIONS) -> DataFrame:
    """``docs`` without the documents predicted toxic, each row judged by its
    own text."""
    terms, cut = _learn(docs, labels, exceptions)

    def spare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(terms, exceptions)
        for batch in batches:
            weights = np.array([weigh(fold(t.decode("utf-8", "replace")), found) for _, _, texts in text_chunks(batch.column("text")) for t in texts], float)
            yield batch.filter(pa.array(weights / (weights + cut) < 0.5))

    return docs.mapInArrow(spare, docs.schema)
