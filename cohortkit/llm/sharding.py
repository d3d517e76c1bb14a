"""Shards of nearly equal size by histogram sort, in DataFrame operations.

Documents are ordered by a hash of their text and then of their ID.  The
boundaries between shards are found by counting the exact bytes below
candidate boundaries, again and again over the narrower ranges that hold a
wanted boundary, until each is within a tolerance.  Only then do rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import durable
from cohortkit.sources.tables import read_table

# Each key has two parts of 60 bits, cut into digits of 12: one round counts
# the bytes under each of 4096 values of the next digit.
DIGIT, PART = 12, 60
# Bytes stored with each document besides its text.
ROW_BYTES = 8


def _digit(level: int) -> Column:
    part, place = ("text_key", level) if level < PART // DIGIT else ("id_key", level - PART // DIGIT)
    return F.shiftright(part, PART - DIGIT * (place + 1)).bitwiseAND(F.lit((1 << DIGIT) - 1))


def _inside(low: int, level: int) -> Column:
    """Whether a key is in the range of ``level`` digits that starts at ``low``."""
    text, rest = divmod(low, 1 << PART)
    if level <= PART // DIGIT:
        return (F.col("text_key") >= text) & (F.col("text_key") < text + (1 << (PART - DIGIT * level)))
    return (F.col("text_key") == text) & (F.col("id_key") >= rest) & (F.col("id_key") < rest + (1 << (2 * PART - DIGIT * level)))


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards`` - 1 boundaries, as keys of 120 bits.

    ``keys`` has size, text_key and id_key.  A boundary is taken when the
    bytes below it miss the wanted number by at most ``tolerance`` of a
    shard; equal texts are cut apart only where no boundary between texts is
    that near.  A round brings at most 4096 sums per open boundary.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = [total * i / shards for i in range(1, shards)]
    splitters = [0] * len(wanted)
    # For each range that holds wanted boundaries: the bytes below it, and which.
    ranges = {0: (0, list(range(len(wanted))))} if total else {}
    for level in range(2 * PART // DIGIT):
        if not ranges:
            break
        width = 1 << (2 * PART - DIGIT * (level + 1))
        lows = list(ranges)
        place = F.coalesce(*(F.when(_inside(low, level), F.lit(i)) for i, low in enumerate(lows)))
        counted = keys.select(place.alias("range"), _digit(level).alias("digit"), "size").where("range is not null")
        sums = counted.groupBy("range", "digit").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("range", "digit").collect()
        finer: dict[int, tuple[int, list[int]]] = {}
        for i, low in enumerate(lows):
            below, open_ones = ranges[low]
            for row in (r for r in sums if r["range"] == i):
                start = low + row.digit * width
                for k in [k for k in open_ones if wanted[k] <= below + row["size"]]:
                    under, over = wanted[k] - below, below + row["size"] - wanted[k]
                    if min(under, over) <= tolerance * total / shards or row.n == 1 or width == 1:
                        splitters[k] = start if under <= over else start + width
                    else:
                        finer.setdefault(start, (below, []))[1].append(k)
                    open_ones.remove(k)
                below += row["size"]
        ranges = finer
    return splitters


def shard_evenly(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """The shard (from 0) and the slot in it (gapless from 0) per document,
    with its size in bytes and its text's CRC-32.

    A NULL text has no bytes and the CRC of an empty one.  An empty table
    gives an empty result.  Rows alike in text and ID get slots in any order.
    Slots are numbered in cells of a shard that run in parallel; a cell takes
    rows by a hash of the ID, so copies of one text spread over all of them.
    """
    text = F.coalesce("text", F.lit(""))
    keys = durable(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - PART).alias("text_key"), F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - PART).alias("id_key")))
    shard = F.lit(0)
    for boundary in find_splitters(keys, shards, tolerance):
        high, low = divmod(boundary, 1 << PART)
        shard += F.when((F.col("text_key") > high) | ((F.col("text_key") == high) & (F.col("id_key") >= low)), 1).otherwise(0)
    cells = 1 + 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards
    placed = keys.withColumn("shard", shard).withColumn("cell", F.col("id_key") % cells)
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "cell").orderBy("text_key", "id_key", "doc_id")
    numbered = placed.withColumn("place", F.row_number().over(order))
    # One row per shard and cell: a few times the shuffle partitions.
    joined = numbered.join(F.broadcast(firsts), ["shard", "cell"])
    return joined.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shard_evenly(read_table(spark, data_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
