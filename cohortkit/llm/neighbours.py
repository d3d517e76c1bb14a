"""Nearest neighbours by cosine with an adaptive scan of dimensions.

Vectors lie in lists around centroids.  Within each probed list the rotated
vectors are read in blocks of columns; after each block a hypothesis test on
the partial distance abandons the candidates that can hardly come near enough.
Finalists are scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import durable, small_batches
from cohortkit.sources.tables import read_table

# Vectors that teach the centroids, and centroids at most.
TRAINING_ROWS, MAX_LISTS = 16_384, 4_096
# The share of lists that a query probes, and at least so many.  Vectors
# without clusters need most lists for nine in ten true neighbours.
PROBE_SHARE, MIN_PROBES = 0.7, 8
# Columns read between tests, and how sure a test is (standard deviations).
COLUMNS, CAUTION = 16, 2.1
# Candidates and queries that meet in one task, and so many at least where
# there are few vectors for many tasks.
BLOCK_ROWS, LEAST_ROWS = 50_000, 4_096


def _finite(vector: str) -> Column:
    """Whether a vector has numbers only, one of them not 0."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(m: np.ndarray) -> np.ndarray:
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of unit vectors by spherical k-means."""
    centres = sample[np.random.default_rng(3).choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _place(centres: np.ndarray):
    """Each vector with the number of its nearest list."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            near = (_unit(_matrix(batch.column("embedding"))) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(near.astype(np.int32))], ["vec_id", "embedding", "list"])

    return place


def blocks_of_lists(sizes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks of each list.

    Small lists share a block of about ``rows`` vectors, and a list that is
    larger has blocks of its own."""
    first, pieces = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // rows))
    block, filled = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if filled and filled + size > rows:
            block, filled = block + 1, 0
        first[i] = block
        filled += size
        if pieces[i] > 1:
            block, filled = block + int(pieces[i]), 0
    return first, pieces


def _probe(centres: np.ndarray, probes: int, first: np.ndarray, pieces: np.ndarray):
    """Each query once for every block that holds lists near it, with these
    lists, the nearest first."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            near = np.argsort(-(_unit(_matrix(batch.column("embedding"))) @ centres.T), axis=1, kind="stable")[:, :probes].ravel()
            query = np.repeat(np.arange(batch.num_rows), len(near) // max(1, batch.num_rows))
            times = pieces[near]
            piece = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            near, query = np.repeat(near, times), np.repeat(query, times)
            block = first[near] + piece
            order = np.lexsort((block, query))
            near, query, block = near[order], query[order], block[order]
            cuts = np.flatnonzero((np.diff(query, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
            lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(near)).astype(np.int32)), pa.array(near.astype(np.int32)))
            at = pa.array(query[cuts])
            yield pa.RecordBatch.from_arrays([batch.column("source_id").take(at), batch.column("embedding").take(at), lists, pa.array(block[cuts].astype(np.int32))], ["source_id", "embedding", "lists", "block"])

    return probe


def column_blocks(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows cut into blocks of columns, each with its squared lengths."""
    blocks = [np.ascontiguousarray(rows[:, c : c + COLUMNS]) for c in range(0, rows.shape[1], COLUMNS)]
    return [(b, np.einsum("ij,ij->i", b, b)) for b in blocks]


def scan(query: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int, lists: list[tuple[int, int]]) -> np.ndarray:
    """Positions of the rows that may be among the ``k`` nearest to a query,
    in the given lists (first row, end row).

    All are rotated unit vectors.  With d of D columns read, a row whose
    partial squared distance times D/d exceeds the k-th best one so far by
    more than a factor (1 + caution/sqrt(d))^2 is abandoned."""
    width = len(query)
    limit, kept, reached, best = np.inf, [], [], np.zeros(0, np.float32)
    # A few rows set the first limit; the others are held to it.
    start = min(lists[0][1], lists[0][0] + 64 * k)
    for first, end in [(lists[0][0], start), (start, lists[0][1]), *lists[1:]]:
        alive, partial, read = None, np.zeros(end - first, np.float32), 0
        for columns, squares in blocks:
            part = query[read : read + COLUMNS]
            rows, lengths = (columns[first:end], squares[first:end]) if alive is None else (columns[alive], squares[alive])
            partial = partial + (lengths - 2 * (rows @ part) + part @ part)
            read += len(part)
            slack = (1 + CAUTION / np.sqrt(read)) ** 2 if read < width else 1.0
            good = np.flatnonzero(partial * (width / read) <= limit * slack + 1e-5)
            alive, partial = good + first if alive is None else alive[good], partial[good]
            if not len(alive):
                break
        else:
            kept.append(alive)
            reached.append(partial)
            best = np.concatenate((best, partial))
            if len(best) >= k:
                best = np.partition(best, k - 1)[:k]
                limit = best[k - 1]
    return np.concatenate(kept)[np.concatenate(reached) <= limit + 1e-5] if kept else np.zeros(0, np.int64)


def _search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(queries) and len(rows):
            rows = rows.sort_by("list")
            q, x = _matrix(queries["embedding"].combine_chunks()), _matrix(rows["embedding"].combine_chunks())
            turn = np.linalg.qr(np.random.default_rng(5).normal(size=(x.shape[1],) * 2))[0]
            turned_q, turned_x = (_unit(q) @ turn).astype(np.float32), (_unit(x) @ turn).astype(np.float32)
            blocks = column_blocks(turned_x)
            ids, norms, numbers = rows["vec_id"].to_numpy(), np.sqrt((x * x).sum(axis=1)), rows["list"].to_numpy()
            held, starts = np.unique(numbers, return_index=True)
            ranges = dict(zip(held.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(x)])))
            for number, lists, vector, turned in zip(queries["source_id"].to_pylist(), queries["lists"].to_pylist(), q, turned_q):
                probed = [ranges[n] for n in lists if n in ranges]
                if not probed:
                    continue
                near = scan(turned, blocks, k, probed)
                scores = (x[near] * vector).sum(axis=1) / (norms[near] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[near], -scores))[:k]
                found += [(number, int(ids[near[i]]), float(scores[i])) for i in best]
        a, b, s = zip(*found) if found else ((), (), ())
        return pa.table({"source_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(s, pa.float64())})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` nearest.

    Score is the cosine of the original vectors in double precision; ties go
    to the smaller vec_id.  A vector that is NULL, all zero, holds NULL or a
    non-finite number, or isn't of the commonest length takes no part.
    Repeated rows count once.  An ID with several vectors asks with each of
    them, and is listed once for a query, with its best score.

    Of equal vectors only the ``k`` + 1 smallest IDs can be an answer, and
    equal queries are searched once, so copies don't crowd a list.  Lists lie
    in blocks of rows, which large lists have several of.  A query visits each
    block once, whatever the number of its lists there.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")).where(F.col("vec_id").isNotNull() & _finite("embedding"))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == lengths.n)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = usable.select("vec_id", "embedding", F.dense_rank().over(same).alias("copy")).where(F.col("copy") <= k + 1).select("vec_id", "embedding").distinct()
    asked = durable(usable.where("asks").select("vec_id", "embedding").distinct().withColumn("source_id", F.xxhash64("embedding")))

    count = lengths["count"]
    share = min(1.0, TRAINING_ROWS / count)
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("embedding").toPandas()
    lists = min(MAX_LISTS, 1 + int(np.sqrt(count) / 2))
    centres = centroids(_unit(np.array(sample["embedding"].tolist(), np.float64)), lists) if len(sample) else np.eye(1, lengths.n)
    probes = min(len(centres), max(MIN_PROBES, int(np.ceil(PROBE_SHARE * len(centres)))))

    vector = f"embedding {dict(vectors.dtypes)['embedding']}"
    stored = durable(candidates.mapInArrow(_place(centres), f"vec_id long, {vector}, list int"))
    # One row per list: MAX_LISTS bounds it.
    sizes = np.zeros(len(centres), np.int64)
    for number, size in stored.groupBy("list").count().collect():
        sizes[number] = size
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first, pieces = blocks_of_lists(sizes, min(BLOCK_ROWS, max(LEAST_ROWS, int(sizes.sum()) // tasks)))
    turns = 1 + asked.count() // BLOCK_ROWS

    begins, cut = (F.array(*(F.lit(int(n)) for n in numbers)) for numbers in (first, pieces))
    block = F.get(begins, F.col("list")) + F.pmod(F.xxhash64("vec_id"), F.get(cut, F.col("list")))
    rows = stored.select("vec_id", "embedding", "list", block.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    sources = asked.select("source_id", "embedding").dropDuplicates(["source_id"])
    queries = sources.mapInArrow(_probe(centres, probes, first, pieces), f"source_id long, {vector}, lists array<int>, block int")
    queries = queries.withColumn("turn", F.pmod("source_id", F.lit(turns)).cast("int"))
    key = ["block", "turn"]
    found = queries.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(_search(k + 1), "source_id long, vec_id long, score double")
    best = Window.partitionBy("source_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    ranked = asked.select(F.col("vec_id").alias("query_id"), "source_id").join(found, "source_id").where("query_id <> vec_id")
    ranked = ranked.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
