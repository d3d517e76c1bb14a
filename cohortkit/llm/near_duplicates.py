"""Near-duplicate documents: MinHash bands find candidates, odd sketches
estimate their similarity, and full shingle sets confirm each link."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import durable, shingle_sets, text_chunks, with_row_keys
from cohortkit.operators.components import components
from cohortkit.sources.tables import read_table

# Two sets of similarity 0.8 share none of 30 bands of 5 minima with
# probability (1 - 0.8 ** 5) ** 30, about 7 in a million.
BANDS, ROWS = 30, 5
# Bits of an odd sketch, in four 64-bit words.
SKETCH_BITS = 256
# How far a sketch may put a pair below the threshold before the pair is
# given up: about five standard deviations of the estimate.
SKETCH_MARGIN = 0.2
# In a band's bucket each document is first compared with so many successors.
NEIGHBOURS = 3
# Documents of a block, and shingles compared at once, when large buckets that
# hold several components are compared in full.
BLOCK_DOCS, COMPARED_SHINGLES = 512, 4096

_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, s0 long, s1 long, s2 long, s3 long, bands array<long>"


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, np.multiply.outer(_FACTORS, shingles[i : i + 512]).min(axis=1), out=least)
    return least


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for lo, hi, texts in text_chunks(batch.column("text")):
                sets = shingle_sets(texts, width)
                numbers = np.zeros((len(sets), 7), np.uint64)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                for i, s in enumerate(sets):
                    samples = _scramble(_minima(s) + _SALTS)
                    # Each sample flips one bit: what two sets share cancels out.
                    odd = np.bincount((samples >> np.uint64(56)).astype(np.int64), minlength=SKETCH_BITS) & 1
                    numbers[i, 0] = len(s)
                    numbers[i, 1], numbers[i, 2] = s.sum(dtype=np.uint64), _scramble(s).sum(dtype=np.uint64)
                    numbers[i, 3:] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
                    bands[i] = _scramble(samples.reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64))
                signed = numbers.view(np.int64)
                flat = pa.array(bands.view(np.int64).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat)
                names = ["doc_id", "n_shingles", "set_a", "set_b", "s0", "s1", "s2", "s3", "bands"]
                yield pa.RecordBatch.from_arrays([ids.slice(lo, hi - lo), *(pa.array(signed[:, j]) for j in range(7)), lists], names)

    return sign


def _confirm(width: int, percent: int):
    """Keep the pairs whose full shingle sets reach the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for lo, hi, texts in text_chunks(batch.column("text_a")):
                others = [t or b"" for t in batch.column("text_b").slice(lo, hi - lo).cast(pa.large_binary()).to_pylist()]
                for x, y in zip(shingle_sets(texts, width), shingle_sets(others, width)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _alike(left: str, right: str, percent: int) -> Column:
    """Whether two odd sketches, in columns named by prefix and word, allow
    the wanted similarity.

    With k samples and n bits, sets of similarity J differ in about
    n/2 (1 - exp(-4k(1 - J)/n)) bits."""
    least = max(0.0, percent / 100 - SKETCH_MARGIN)
    most = SKETCH_BITS / 2 * (1 - np.exp(-4 * BANDS * ROWS * (1 - least) / SKETCH_BITS))
    words = [F.bit_count(F.col(f"{left}{i}").bitwiseXOR(F.col(f"{right}{i}"))) for i in range(4)]
    return words[0] + words[1] + words[2] + words[3] <= float(most)


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose sketches allow the wanted similarity."""
    left = sketches.select(F.col("doc_id").alias("a"), *(F.col(f"s{i}").alias(f"x{i}") for i in range(4)))
    right = sketches.select(F.col("doc_id").alias("b"), *(F.col(f"s{i}").alias(f"y{i}") for i in range(4)))
    return pairs.join(left, "a").join(right, "b").where(_alike("x", "y", percent)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each document.

    Documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` / 100; component_id is the
    smallest doc_id reachable over links.  Texts without words have no
    shingles and no links.  Rows with a NULL doc_id come back unlinked, with a
    NULL component and kept.  An empty table gives an empty result.

    Equal sets collapse to one representative first, so a group of copies of
    any size costs one row per copy.  Buckets then propose a few successors
    per member rather than all pairs.  Only buckets that still hold several
    components afterwards, too large to have been compared in full, are
    compared block by block inside tasks.  So large groups of near copies make
    few rows, and no link between components is skipped.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signed = durable(texts.mapInArrow(_signatures(width), _SIGNATURE))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    sets = ["n_shingles", "set_a", "set_b"]
    first = usable.groupBy(*sets).agg(F.min("doc_id").alias("rep"))
    copies = durable(usable.select("doc_id", *sets).join(first, sets).select("doc_id", "rep"))
    reps = copies.where("doc_id = rep").select("doc_id").distinct()
    lone = usable.join(reps, "doc_id", "left_semi")
    sketches = lone.select("doc_id", "s0", "s1", "s2", "s3").dropDuplicates(["doc_id"])

    order = Window.partitionBy("bucket").orderBy("doc_id")
    members = lone.select("doc_id", F.explode("bands").alias("bucket"))
    following = [F.lead("doc_id", i).over(order) for i in range(1, NEIGHBOURS + 1)]
    placed = members.select(
        "bucket", "doc_id", F.array_compact(F.array(*following)).alias("next"),
        F.count("*").over(Window.partitionBy("bucket")).alias("size"),
    )
    placed = durable(placed.where("size > 1"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        return durable(pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirm(width, percent), "a long, b long"))

    pairs = placed.select(F.col("doc_id").alias("a"), F.explode("next").alias("b")).where("a <> b").distinct()
    links = confirmed(_plausible(pairs, sketches, percent))
    found = components(links)

    crowded = placed.where(F.col("size") > NEIGHBOURS + 1).select("bucket", "doc_id")
    named = crowded.join(found.withColumnRenamed("a", "doc_id"), "doc_id", "left").select("bucket", "doc_id", F.coalesce("b", "doc_id").alias("part"))
    split = named.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("bucket")
    unsettled = durable(named.join(split, "bucket", "left_semi"))
    if not unsettled.isEmpty():
        found = components(found.union(_across(unsettled, texts, width, percent)))

    roots = copies.join(found.select(F.col("a").alias("rep"), F.col("b").alias("root")), "rep", "left").select("doc_id", F.coalesce("root", "rep").alias("component_id")).distinct()
    named = signed.select("doc_id", "n_shingles").join(roots, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, by products of 0/1 matrices over
    the shingles that occur more than once."""
    found, number = np.unique(np.concatenate(sets), return_inverse=True)
    times = np.bincount(number, minlength=len(found))
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[number]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((times > 1).sum()), COMPARED_SHINGLES):
        part = slice(*np.searchsorted(column, (first, first + COMPARED_SHINGLES)))
        held = np.zeros((len(sets), COMPARED_SHINGLES), np.float32)
        held[row[part], column[part] - first] = 1
        common += held @ held.T
    return common


def _link_block(width: int, percent: int):
    """Links between the components of one block pair, as few as join all that
    belong together."""

    def link(rows: pa.Table) -> pa.Table:
        ids, parts = rows["doc_id"].to_pylist(), rows["part"].to_pylist()
        texts = rows["text"].combine_chunks()
        sets = [s for _, _, t in text_chunks(texts) for s in shingle_sets(t, width)]
        common, sizes = _common_counts(sets), np.array([len(s) for s in sets])
        similar = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
        numbers = np.unique(parts, return_inverse=True)[1]
        root = list(range(len(ids)))
        links = []
        for x, y in np.argwhere(np.triu(similar & (numbers[:, None] != numbers[None]))).tolist():
            a, b = numbers[x], numbers[y]
            while root[a] != a:
                root[a] = a = root[root[a]]
            while root[b] != b:
                root[b] = b = root[root[b]]
            if a != b:
                root[a] = b
                links.append((ids[x], ids[y]))
        left, right = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return link


def _across(rows: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links between the components (part) that share a bucket.

    Documents connected through buckets are cut into blocks, and each two
    blocks are compared in full inside one task, which returns no more links
    than there are components."""
    firsts = rows.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    crowds = components(rows.join(firsts, "bucket").select(F.col("doc_id").alias("a"), "b"))
    members = rows.select("doc_id", "part").distinct().join(crowds.withColumnRenamed("a", "doc_id"), "doc_id", "left")
    members = members.select("doc_id", "part", F.coalesce("b", "doc_id").alias("crowd"))
    blocks = members.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "crowd").join(texts, "doc_id").withColumn("own", own)
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = [F.col("crowd"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return paired.select("doc_id", "part", "text", *key).groupBy("crowd", "low", "high").applyInArrow(_link_block(width, percent), "a long, b long")


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate clusters of all documents over four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def _distinct_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ID and text.  Without repeated rows,
    which hashes tell, nothing is moved or written.  Rows with neither an ID
    nor words all stay: nothing says that they are the same document."""
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    repeated = durable(keyed.where(r"doc_id is not null or text rlike '\\S'").groupBy("__row").count().where("count > 1").select("__row"))
    if repeated.isEmpty():
        return docs
    ones = keyed.join(repeated, "__row", "left_semi").dropDuplicates(["doc_id", "text"])
    return durable(keyed.join(repeated, "__row", "left_anti").unionByName(ones).drop("__row"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one
    with the smallest ID.  Of rows with the same ID and text one stays.  Rows
    with a NULL ID, or with an ID that another text has too, are compared like
    any other and come after those with an ID of their own."""
    docs = with_row_keys(_distinct_rows(docs), "__key")
    dropped = near_duplicates(docs.select(F.col("__key").alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, docs["__key"] == F.col("__dropped"), "left_anti").drop("__key")
