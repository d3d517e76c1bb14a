"""Text quality by a support vector machine over naive Bayes features.

A text's features are the n-grams it holds, present or not, each scaled by
the log-count ratio of good to poor documents.  A linear hinge-loss model is
fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import durable, held_out, text_chunks, training_rows, word_hashes
from cohortkit.sources.tables import read_table

# Byte trigrams are hashed to so many indicators; as many more hold word
# trigrams, of which a word said three times in a row shares one indicator.
FEATURES = 1 << 16
# The labelled documents that fit the model: one task holds their indicators.
TRAINING_ROWS = 8_000
EPOCHS, PENALTY = 12, 1.0
# From this score up a document counts as good.
GOOD = 0.3


def indicators(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct n-gram indicators of each text."""
    words, bounds = word_hashes(texts)
    n = max(0, len(words) - 2)
    same = (words[:n] == words[1 : n + 1]) & (words[:n] == words[2 : n + 2])
    grams = (words[:n] * np.uint64(3) + words[1 : n + 1] * np.uint64(5) + words[2 : n + 2]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
    grams = np.where(same, 0, grams.astype(np.int64))
    out = []
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        held = np.zeros(2 * FEATURES, bool)
        buf = np.frombuffer(text, np.uint8).astype(np.uint32)
        if len(buf) > 2:
            held[(buf[:-2] << 16 | buf[1:-1] << 8 | buf[2:]) * np.uint32(2654435761) >> np.uint32(16)] = True
        held[FEATURES + grams[a : max(a, b - 2)]] = True
        out.append(np.flatnonzero(held))
    return out


def fit(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights per indicator, then intercept, slope and offset of the score.

    Dual coordinate descent on max(0, 1 - y f(x)) with unit-length inputs."""
    good = labels > 0
    counts = np.ones((2, 2 * FEATURES))
    for r, g in zip(rows, good):
        counts[int(g), r] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[r] / max(1e-9, np.linalg.norm(ratio[r])) for r in rows]
    y = np.where(good, 1.0, -1.0)
    # Both classes weigh alike, however rare one is.
    upper = PENALTY * np.where(good, len(y) / (2 * max(1, good.sum())), len(y) / (2 * max(1, (~good).sum())))
    w, b, alpha = np.zeros(2 * FEATURES), 0.0, np.zeros(len(y))
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(y)):
            gradient = y[i] * (w[rows[i]] @ values[i] + b) - 1
            step = min(max(alpha[i] - gradient / 2, 0.0), upper[i]) - alpha[i]
            if step:
                alpha[i] += step
                w[rows[i]] += step * y[i] * values[i]
                b += step * y[i]
    return np.concatenate((w * ratio, ratio**2, [b]))


def margins(rows: list[np.ndarray], model: np.ndarray) -> np.ndarray:
    """Signed distances from the boundary, positive for good texts."""
    w, squares, b = model[: 2 * FEATURES], model[2 * FEATURES : -1], model[-1]
    return np.array([w[r].sum() / max(1e-9, np.sqrt(squares[r].sum())) + b for r in rows])


def _fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    held = [x for _, _, texts in text_chunks(pa.array(rows["text"], pa.string())) for x in indicators(texts)]
    return pd.DataFrame({"model": [fit(held, rows["label"].to_numpy()).tolist()]})


def _score(model: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [margins(indicators(texts), model) for _, _, texts in text_chunks(batch.column("text"))]
            margin = np.concatenate([np.zeros(0), *found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-4 * margin - np.log(GOOD / (1 - GOOD)))))], ["doc_id", "score"])

    return score


def text_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 up).

    The boundary of the model has score 0.3.  Only labelled documents outside
    the held-out fifth are learned from, about :data:`TRAINING_ROWS` of them.
    NULL and empty texts have no indicators and get the intercept's score.
    With labels of one class only, every score is that class, 0 or 1; without
    labels nothing speaks against a text, and every score is 1.
    """
    # Written once, as both steps below read them.
    rows = durable(training_rows(docs, labels, "quality", TRAINING_ROWS))
    classes = rows.agg(F.min("label"), F.max("label")).first()
    if classes[0] == classes[1]:
        scored = docs.select("doc_id", F.lit(0.0 if classes[0] == 0 else 1.0).alias("score"))
    else:
        model = np.array(rows.withColumn("one", F.lit(True)).groupBy("one").applyInPandas(_fit_group, "model array<double>").first().model, np.float64)
        scored = docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels table."""
    return text_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
