"""Repeated passages, found with a suffix array spread over the cluster.

Each window of bytes has an anchor: of the shorter strings in it, the one with
the smallest hash.  Equal windows have equal anchors at equal places, so a
repeated window shows as an anchor met twice.  The texts after such anchors,
sorted, form a suffix array; a stack scan of its common-prefix lengths yields
the intervals of suffixes that share a prefix.  Within an interval the common
lengths to the left tell how far each repeat extends, for all occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import durable, range_hashes, rolling_hashes, row_key, small_batches, text_chunks, word_places
from cohortkit.sources.tables import read_table

# An anchor is this part of a window long.
ANCHOR_PART = 4
# Bits of a packed minimum that hold the place in a chunk of text.
_PLACE = np.uint64((1 << 32) - 1)


def anchor_places(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, place in the text, hash) of the anchors of all windows."""
    size = window // ANCHOR_PART
    buf = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(buf) < window:
        return none, none, none
    hashes = rolling_hashes(buf, size)
    # The least of each run: the end of one block and the start of the next.
    run = window - size + 1
    packed = np.full(-(-len(hashes) // run) * run, np.iinfo(np.uint64).max)
    packed[: len(hashes)] = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    blocks = packed.reshape(-1, run)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(buf) - window + 1
    places = (np.minimum(back[:starts], ahead[run - 1 : run - 1 + starts]) & _PLACE).astype(np.int64)
    lengths = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    places = places[owner[:starts] == owner[window - 1 :]]
    places = places[np.diff(places, prepend=-1) != 0]
    return owner[places], places - (np.cumsum(lengths) - lengths)[owner[places]], hashes[places].view(np.int64)


def _anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_chunks(batch.column("text")):
                row, place, anchor = anchor_places(texts, window)
                at = pa.array(row.astype(np.int64))
                keys = [batch.column(c).slice(lo, hi - lo).take(at) for c in ("doc_id", "text_key")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(place.astype(np.int64)), pa.array(anchor.astype(np.int64))], ["doc_id", "text_key", "place", "anchor"])

    return find


# Rows on their way to the task of their anchor.  ``dealt`` says which task that
# is.  Rows with an ``end`` are finished spans, which may go anywhere.
_CONTEXTS = "dealt long, anchor long, after binary, before binary, doc_id long, text_key long, place long, end long"
_CONTEXT_SCHEMA = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in _CONTEXTS.split(", ")])
# In place of an occurrence whose span is finished, but which others may repeat.
_DONE = -(1 << 63)


def _whole(where: tuple[int, int, int], after: bytes, before: bytes, anchor: int) -> tuple:
    """The finished span of an occurrence that is repeated as far as seen."""
    doc, key, place = where
    return (doc ^ place, anchor, None, None, doc, key, place - len(before), place + len(after))


def _contexts(window: int):
    """Up to a window of text from each anchor on, and what comes before it,
    backwards.  Of occurrences that are alike on both sides only one goes on,
    so that a passage met everywhere doesn't fill the task of its anchor."""
    size = window // ANCHOR_PART

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = batch.column("found")
            anchors = found.flatten()
            rows = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False)).tolist()
            texts, docs, keys = (c.to_pylist() for c in (batch.column("text").cast(pa.binary()), batch.column("doc_id"), batch.column("text_key")))
            met: dict[tuple, tuple] = {}
            out = []
            for row, anchor, place in zip(rows, anchors.field("anchor").to_pylist(), anchors.field("place").to_pylist()):
                text = texts[row]
                after, before = text[place : place + window], text[max(0, place + size - window) : place][::-1]
                where = (docs[row], keys[row], place)
                first = met.setdefault((anchor, after, before), where)
                if first is where:
                    continue
                # Alike on both sides: each repeats the other.
                if len(after) + len(before) >= window:
                    if first[0] != _DONE:
                        out.append(_whole(first, after, before, anchor))
                        met[anchor, after, before] = (_DONE, _DONE, _DONE)
                    out.append(_whole(where, after, before, anchor))
            out += [(anchor, anchor, after, before, *where, None) for (anchor, after, before), where in met.items()]
            columns = list(zip(*out)) or [()] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CONTEXT_SCHEMA)], schema=_CONTEXT_SCHEMA)

    return cut


def prefix_intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(shared length, first, last) of each node of the common-prefix interval
    tree, children first; ``common`` has the length that neighbours share."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), -1]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, i
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _padded(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(s.ljust(width, b"\0") for s in strings)
    return np.frombuffer(joined, np.uint8).reshape(len(strings), width), np.array([len(s) for s in strings])


def _neighbours_share(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Lengths of the common prefixes of successive rows."""
    differ = rows[1:] != rows[:-1]
    length = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(length, np.minimum(sizes[1:], sizes[:-1]))


def repeat_extents(after: list[bytes], before: list[bytes], window: int) -> np.ndarray:
    """How far to the left and right of its anchor each occurrence is part of
    a repeat of at least ``window`` bytes; zeros where it is of none.

    ``after`` is sorted, and no two occurrences are equal on both sides.  A
    node's suffixes share its length to the right.  Sorted by what comes
    before them, each one's neighbours show its longest extension to the left
    there; where all extend alike, a parent has nothing to add.
    """
    out = np.zeros((len(after), 2), np.int64)
    right, right_sizes = _padded(after, window)
    left, left_sizes = _padded(before, window)
    order = np.array(sorted(range(len(before)), key=before.__getitem__))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    for depth, first, last in prefix_intervals(_neighbours_share(right, right_sizes)):
        members = order[np.sort(rank[first : last + 1])]
        shared = _neighbours_share(left[members], left_sizes[members])
        best = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))
        hit = best + depth >= window
        if hit.any():
            out[members[hit]] = np.maximum(out[members[hit]], np.stack((best[hit], np.full(hit.sum(), depth)), axis=1))
    return out


def _covered(window: int):
    """Covered stretches of text from rows sorted by anchor and contexts."""

    def close(group: list[tuple], out: list[tuple]) -> None:
        if len(group) > 1:
            extents = repeat_extents([g[1] for g in group], [g[2] for g in group], window)
            out += [(doc, key, place - l, place + r, g[0]) for g, (l, r) in zip(group, extents.tolist()) if r and g[3] for doc, key, place in g[3:]]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        for batch in small_batches(batches, 2048):
            out: list[tuple] = []
            for _, anchor, after, before, *where, end in zip(*(c.to_pylist() for c in batch.columns)):
                if end is not None:
                    out.append((*where, end, anchor))
                    continue
                if group and group[-1][0] != anchor:
                    close(group, out)
                    group = []
                known = None if where[0] == _DONE else tuple(where)
                if group and group[-1][1:3] == (after, before):
                    # Alike on both sides: each is a repeat of the other.  One stays to meet the rest.
                    if len(after) + len(before) >= window:
                        for doc, key, place in filter(None, (known, group[-1][3])):
                            out.append((doc, key, place - len(before), place + len(after), anchor))
                        group[-1] = (anchor, after, before, None)
                    continue
                group.append((anchor, after, before, known))
            yield _spans(out)
        out = []
        close(group, out)
        yield _spans(out)

    return scan


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_key", "first", "end", "repeat_id"])


def repeated_spans(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """(spans, copied) of ``docs`` with doc_id, text, text_key and n_bytes.

    ``spans`` has the stretches (first, end) of bytes that repeats of at least
    ``window`` bytes cover, with a repeat_id that all occurrences share;
    ``copied`` has the documents whose whole text occurs more than once, which
    are covered throughout.  Of these only one is searched.
    """
    whole = ["text_key", "n_bytes"]
    long_enough = docs.where(F.col("n_bytes") >= window)
    texts = long_enough.groupBy(*whole).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    narrow = long_enough.select("doc_id", *whole)
    copied = narrow.join(texts.where("copies > 1").select(*whole), whole, "left_semi").select("doc_id", "text_key").distinct()
    reps = texts.select(F.col("rep").alias("doc_id"), "text_key")

    schema = "doc_id long, text_key long, place long, anchor long"
    anchors = long_enough.select("doc_id", "text_key", "text").mapInArrow(_anchors(window), schema)
    # Found twice, as a written copy would take more disk.
    anchors = anchors.join(reps, ["doc_id", "text_key"], "left_semi")
    # Written, so that Spark can split the join for anchors that are everywhere.
    twice = durable(anchors.groupBy("anchor").count().where("count > 1").select("anchor"))
    found = anchors.join(twice, "anchor", "left_semi").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("place", "anchor")).alias("found"))
    contexts = long_enough.select("doc_id", "text_key", "text").join(found, ["doc_id", "text_key"]).mapInArrow(
        _contexts(window), _CONTEXTS)
    sorted_rows = contexts.repartition("dealt").sortWithinPartitions("anchor", "after", "before")
    spans = sorted_rows.mapInArrow(_covered(window), "doc_id long, text_key long, first long, end long, repeat_id long")
    return durable(spans), copied


_RUNS = "doc_id long, text_key long, first long, end long, repeat_id long, finished boolean"
_RUN_SCHEMA = pa.schema([(c.split()[0], pa.bool_() if "boolean" in c else pa.int64()) for c in _RUNS.split(", ")])


def _short_runs(window: int, words: int):
    """All runs of so many words that take less than a window of bytes.

    Runs that texts handled together repeat are finished there and merged
    into spans; one row without a document tells others of each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_chunks(batch.column("text")):
                buf = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
                starts, ends = word_places(buf)
                first, end = starts[: max(0, len(starts) - words + 1)], ends[words - 1 :]
                begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
                row = np.searchsorted(begins, first, "right") - 1
                short = (end - first < window) & (end <= begins[row + 1])
                row, first, end = row[short], first[short], end[short]
                ids, which, times = np.unique(range_hashes(buf, first, end).view(np.int64), return_inverse=True, return_counts=True)
                keys = [batch.column(c).slice(lo, hi - lo) for c in ("doc_id", "text_key")]

                def rows(at: np.ndarray, until: np.ndarray, finished: bool) -> pa.RecordBatch:
                    places = [pa.array((x - begins[row[at]]).astype(np.int64)) for x in (first[at], end[until])]
                    return pa.RecordBatch.from_arrays([*(k.take(pa.array(row[at])) for k in keys), *places, pa.array(ids[which[at]]), pa.array(np.full(len(at), finished))], schema=_RUN_SCHEMA)

                once = np.flatnonzero(times[which] == 1)
                yield rows(once, once, False)
                again = np.flatnonzero(times[which] > 1)
                new = (row[again][1:] != row[again][:-1]) | (first[again][1:] > end[again][:-1])
                yield rows(again[np.r_[True, new][: len(again)]], again[np.r_[new, True][: len(again)]], True)
                known = ids[times > 1]
                yield pa.RecordBatch.from_arrays([*(pa.nulls(len(known), pa.int64()) for _ in range(4)), pa.array(known), pa.nulls(len(known), pa.bool_())], schema=_RUN_SCHEMA)

    return find


def repeated_short_runs(docs: DataFrame, window: int, words: int) -> DataFrame:
    """Spans, as in :func:`repeated_spans`, of the runs of ``words`` words that
    occur more than once and are too short for the window."""
    runs = durable(docs.select("doc_id", "text_key", "text").mapInArrow(_short_runs(window, words), _RUNS))
    met = runs.where("finished is null or not finished").groupBy("repeat_id").agg(F.count("*").alias("n"), F.count_if(F.col("finished").isNull()).alias("known"))
    twice = met.where("n > 1 or known > 0").select("repeat_id")
    found = runs.where("not finished").join(twice, "repeat_id", "left_semi").select(runs.columns)
    return found.union(runs.where("finished")).drop("finished")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the covered bytes, and what was removed."""
    for batch in small_batches(batches):
        rows = []
        for text, spans, copied in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "copied"))):
            missing, text = text is None, (text or "").encode()
            merged = [[0, len(text)]] if copied else []
            for s in sorted((s["first"], s["end"]) for s in spans or [] if not copied):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append(list(s))
            edges = [0, *(e for m in merged for e in m), len(text)]
            left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(text), len(text) - len(left), len(merged), hashlib.sha256(left).hexdigest(), None if missing else left.decode("utf-8", "ignore")))
        n, gone, runs, sha, left = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("others"), *(pa.array(c, pa.int64()) for c in (n, gone, runs)), pa.array(sha, pa.string()), pa.array(left, pa.string())],
            ["doc_id", "others", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, window: int, words: int | None = None) -> DataFrame:
    """Each document without the bytes that any string of ``window`` bytes
    covers which also starts elsewhere, in this or another document.  With
    ``words``, a run of so many words counts too, however few bytes it takes.

    Returns doc_id, others (a struct of all columns but the text), n_bytes,
    n_removed, n_spans (removed runs), kept_sha256 of the remaining bytes and
    kept_text, in which a character cut in half is left out.  NULL and short
    texts lose nothing.  An empty table gives an empty result.
    """
    others = F.struct(*(docs[c] for c in docs.columns if c != "text"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", others.alias("others"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text")).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    spans, copied = repeated_spans(keyed, window)
    if words:
        spans = spans.unionByName(repeated_short_runs(keyed, window, words))
    key = ["doc_id", "text_key"]
    cut = spans.groupBy(*key).agg(F.collect_list(F.struct("first", "end")).alias("spans")).withColumn("copied", F.lit(False))
    whole = copied.withColumn("spans", F.lit(None).cast("array<struct<first:bigint,end:bigint>>")).withColumn("copied", F.lit(True))
    found = cut.join(copied, key, "left_anti").unionByName(whole)
    joined = keyed.join(found, key, "left").select("doc_id", "others", "text", "spans", F.coalesce("copied", F.lit(False)).alias("copied"))
    schema = joined.select("doc_id", "others").schema
    for name, kind in {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string", "kept_text": "string"}.items():
        schema = schema.add(name, kind)
    return joined.mapInArrow(_remove, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeats of 400 bytes, and what they lose."""
    return remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), 400).drop("others").withColumnRenamed("kept_text", "text")


def cut_repeats(docs: DataFrame, window: int, words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages, of ``window`` bytes or ``words`` words,
    cut from their texts, n_chars adjusted.

    Rows whose text loses nothing stay as they are."""
    cut = remove_repeats(docs.withColumn("__id", F.col("doc_id")).withColumn("doc_id", row_key()), window, words)
    kept = {c: F.col("others").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("kept_text"), "doc_id": F.col("others.__id")}
    if "n_chars" in kept:
        kept["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept_text").cast(docs.schema["n_chars"].dataType)).otherwise(kept["n_chars"])
    return cut.select(*(kept[c].alias(c) for c in docs.columns))
