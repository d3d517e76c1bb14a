"""What the operators share: the held-out split, bounded training samples,
durable intermediate tables and vectorised word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import shared_root

# Text bytes handled at once inside a task; one longer text is handled alone.
CHUNK_BYTES = 1 << 18

# White space between words: ASCII only.
SPACES = " \t\n\x0b\f\r"
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def row_key() -> Column:
    """The document's ID as a number; without one, a number of 2 ** 62 or more
    made from its text, so that decisions can be joined back to the row."""
    return F.coalesce(F.col("doc_id").cast("long"), _made_key())


def _made_key() -> Column:
    return F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a key that differs between different texts.

    It is :func:`row_key`, but for IDs that several rows have: these rows get
    keys made from the ID and the text, so that one text's fate isn't shared
    by another that only has the same ID."""
    ids = docs.groupBy(F.col("doc_id").alias("__shared")).count().where("count > 1 and __shared is not null").select("__shared")
    shared = durable(ids)
    if shared.isEmpty():
        return docs.withColumn(name, row_key())
    marked = docs.join(shared, docs["doc_id"] == shared["__shared"], "left")
    return marked.withColumn(name, F.when(F.col("__shared").isNull(), row_key()).otherwise(_made_key())).drop("__shared")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """The words of a text, cut at ASCII white space."""
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps neither
    recompute it nor depend on an executor staying alive."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of about ``max_rows`` labelled documents outside the
    held-out fifth, chosen by a hash of the ID; all of them when fewer.

    A document labelled twice counts with its greatest label.  The chosen
    labels are broadcast: ``max_rows`` bounds their number.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    picked = chosen.groupBy(F.col("doc_id").alias("__id")).agg(F.max(label).cast("int").alias("label"))
    rows = docs.select(F.col("doc_id").alias("__id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.join(F.broadcast(picked), "__id").select("text", "label")


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, list[bytes]]]:
    """Cut a text column into runs (first row, end row, UTF-8 texts) of about
    ``limit`` bytes, NULL as an empty text.  Only one run at a time becomes
    Python objects."""
    column = column.cast(pa.large_binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = before = 0
    while first < len(column):
        end = min(int(np.searchsorted(ends, before + limit)) + 1, len(column))
        yield first, end, [t or b"" for t in column.slice(first, end - first).to_pylist()]
        first, before = end, ends[end - 1]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to become Python objects."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


@lru_cache(maxsize=1)
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << exponent
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _running(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a polynomial over the bytes so far, and the factors that move a
    difference of two sums to the polynomial's start."""
    up, down = _powers(max(16, int(len(buf)).bit_length()))
    total = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * up[: len(buf)], out=total[1:])
    return total, down


def range_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end), equal for equal bytes."""
    total, down = _running(buf)
    return mix((total[ends] - total[starts]) * down[starts])


def rolling_hashes(buf: np.ndarray, size: int) -> np.ndarray:
    """The same hashes of all strings of ``size`` bytes, one per start."""
    total, down = _running(buf)
    return mix((total[size:] - total[:-size]) * down[: len(buf) - size + 1])


def word_places(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words of a text that ends with white space."""
    edges = np.flatnonzero(np.diff(_SPACE[buf], prepend=True))
    return edges[::2], edges[1::2]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased and cut at ASCII white space, and
    the bounds of each text's words: text i has words bounds[i]:bounds[i+1]."""
    buf = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    starts, ends = word_places(buf)
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return range_hashes(buf, starts, ends), np.searchsorted(starts, firsts)


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``width`` words, as 64-bit
    hashes.  A shorter text is one shingle; one without words has none."""
    words, bounds = word_hashes(texts)
    n = max(0, len(words) - width + 1)
    rolled = np.full(n, width, np.uint64)
    for j in range(width):
        rolled = rolled * _STEP + words[j : n + j]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                whole = whole * _STEP + w
            sets.append(mix(whole))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
