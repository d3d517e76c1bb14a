"""Benchmark passages inside documents, found with DataFrame operations only.

A document's windows are as long as the benchmark item they may hold, and line
up with a five-word shingle of one.  Their SimHash fingerprints meet the items'
in a multi-index of four blocks: two fingerprints within the radius differ in
few bits of some block, and both are listed under blocks with bits changed.
Candidates are then compared exactly by their weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import durable, with_row_keys
from cohortkit.sources.tables import read_table

SHINGLE_WORDS = 5
# Fingerprints this near, in bits of 64, make a candidate; one of their four
# blocks of 16 bits must then differ in three bits or fewer.  Of unlike pairs
# about one in 25 meets in a block.
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
# Independent fingerprints of each text, of which one must be near.  At
# similarity 0.8 a bit differs with probability 0.15, so about one pair in 40 is
# too far apart in one fingerprint, and one in two million in all four.
FINGERPRINTS = 4
# Shingles of benchmark items held by each task at once; a longer benchmark is
# worked through in several passes.
PASS_SHINGLES = 500_000


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often it's used."""
    return F.transform(F.array(value), body)[0]


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order; none in shorter texts."""
    last = F.size(words) - SHINGLE_WORDS
    every = lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(SHINGLE_WORDS)))
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), every)).otherwise(F.array().cast("array<bigint>"))


def _numbered(shingles: Column) -> Column:
    """Hashes of each shingle with the number of its occurrence.  They are
    distinct, and two texts share as large a part of them as of their weighted
    shingles, so one that occurs often can't outvote the others."""
    return _bound(F.array_sort(shingles), lambda s: F.transform(s, lambda h, i: F.xxhash64(h, i - F.array_position(s, h))))


def _simhashes(shingles: Column) -> Column:
    """Fingerprints of 64 bits: for each one, whether most hashes have it."""
    half, one = F.lit((1 << 32) - 1), F.lit(1).cast("long")
    any_of = lambda bits: F.aggregate(bits, F.lit(0).cast("long"), lambda all_bits, bit: all_bits.bitwiseOR(bit))

    def vote(hashes: Column) -> Column:
        # Each sum counts two bits, 32 places apart.
        counts = lambda b: F.aggregate(hashes, F.lit(0).cast("long"), lambda n, h: n + F.call_function("shiftrightunsigned", h, b).bitwiseAND(F.lit(1 << 32 | 1)))
        most = lambda n, b: F.when(n * 2 > F.size(hashes), F.call_function("shiftleft", one, b)).otherwise(0)
        return any_of(F.transform(F.sequence(F.lit(0), F.lit(31)), lambda b: _bound(counts(b), lambda n: most(n.bitwiseAND(half), b).bitwiseOR(most(F.shiftrightunsigned(n, 32), b + 32)))))

    return _bound(_numbered(shingles), lambda known: F.array(*(_bound(F.transform(known, lambda h: F.xxhash64(h, F.lit(i))), vote) for i in range(FINGERPRINTS))))


def _blocks(prints: str) -> Column:
    """(print, block) for the numbered blocks of all fingerprints."""
    bits = lambda p, j: F.shiftrightunsigned(p, j * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    each = [(F.col(prints)[i], i, j) for i in range(FINGERPRINTS) for j in range(BLOCKS)]
    return F.inline(F.array(*(F.struct(p.alias("print"), (bits(p, j) + ((i * BLOCKS + j) << BLOCK_BITS)).alias("block")) for p, i, j in each)))


def _near_blocks(bits: int) -> Column:
    """One row for each block that differs from ``block`` in so many bits or
    fewer."""
    changes = [x for x in range(1 << BLOCK_BITS) if x.bit_count() <= bits]
    return F.explode(F.transform(F.lit(changes), lambda x: F.col("block").bitwiseXOR(x.cast("long"))))


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two lists of numbered shingles."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, item_id, the first word of the best matching window, and its
    similarity, for each document and benchmark item it holds.

    A window holds an item when their weighted Jaccard similarity over
    five-word shingles is at least ``similarity``.  Such a window shares a
    shingle with its item, so only the windows that line up with a shingle of
    the benchmark get fingerprints.  Items of fewer than five words, NULL
    texts and rows without an ID match nothing.
    """
    worded = benchmark.where("item_id is not null").select("item_id", _words("text").alias("words"))
    items = worded.select("item_id", F.size("words").alias("length"), _bound(F.col("words"), _shingles).alias("shingles")).where(F.size("shingles") > 0)
    items = durable(items.withColumn("prints", _simhashes(F.col("shingles"))))
    known = items.select("length", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    known = durable(known.groupBy("shingle").agg(F.collect_set(F.struct("offset", "length")).alias("places")))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")

    placed = texts.select("doc_id", F.posexplode(_bound(_words("text"), _shingles)).alias("at", "shingle"))
    passes = 1 + known.count() // PASS_SHINGLES
    starts = None
    for i in range(passes):
        part = known.where(F.pmod("shingle", F.lit(passes)) == i)
        met = placed.join(F.broadcast(part), "shingle").select("doc_id", "at", F.explode("places").alias("place"))
        lined = met.select("doc_id", F.greatest(F.col("at") - F.col("place.offset"), F.lit(0)).alias("start"), F.col("place.length").alias("length")).distinct()
        starts = lined if starts is None else starts.union(lined)
    starts = durable(starts.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("windows")))

    cut = lambda words: F.transform("windows", lambda w: F.struct(w.start.alias("start"), w.length.alias("length"), F.slice(words, w.start + 1, w.length).alias("words")))
    windows = texts.join(starts, "doc_id").select("doc_id", F.explode(_bound(_words("text"), cut)).alias("w")).select("doc_id", "w.*")
    windows = windows.select("doc_id", "start", "length", _bound(F.col("words"), _shingles).alias("window"))
    windows = durable(windows.withColumn("marks", _simhashes(F.col("window"))))

    # Of the three bits, one is changed on the windows' side and two on the items'.
    left = windows.select("doc_id", "start", "length", _blocks("marks").alias("mark", "block")).withColumn("block", _near_blocks(1))
    right = items.select("item_id", "length", _blocks("prints").alias("print", "block")).withColumn("block", _near_blocks(RADIUS // BLOCKS - 1))
    # Spark takes the listed items for as small as the benchmark and would broadcast them.
    near = left.join(right.hint("merge"), ["length", "block"]).where(F.bit_count(F.col("mark").bitwiseXOR(F.col("print"))) <= RADIUS)
    near = near.select("doc_id", "start", "length", "item_id").distinct()
    texts_of = [windows.select("doc_id", "start", "length", _numbered(F.col("window")).alias("a")), items.select("item_id", _numbered(F.col("shingles")).alias("b"))]
    compared = near.join(texts_of[0].distinct(), ["doc_id", "start", "length"]).join(texts_of[1].distinct(), "item_id")
    scored = compared.select("doc_id", "item_id", "start", _similarity("a", "b").alias("similarity")).where(F.col("similarity") >= similarity)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.similarity")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by any document."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, with or
    without an ID.  Rows that share an ID are judged each by its own text."""
    docs = with_row_keys(docs, "__key")
    leaks = contaminated(docs.select(F.col("__key").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, docs["__key"] == F.col("__leak"), "left_anti").drop("__key")
