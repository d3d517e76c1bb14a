"""Stretches of text that repeat with a period, such as stuck generators and
copied boilerplate leave behind: found, measured and collapsed to one period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import mix, range_hashes, text_chunks, word_places

SHORTEST = 12
# Splitting almost always settles within a few rounds.  What is left after so
# many is scanned as it is: the scan is exact for any segment.
ROUNDS = 64
# Pairs of places compared at once.
PAIRS = 1 << 20

_RESULT = "doc_id long, runs array<struct<start:long, length:long, period:long>>, collapsed string"


def split_by_frequency(words: np.ndarray, segment: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """Places and segments of the words that may belong to a run.

    A run holds each of its words at least twice, so a word that its segment
    holds once ends the segment there.  The parts are judged anew, as a word
    may be rare in its part though frequent in the whole, and parts that are
    shorter than a run are given up, until nothing changes.
    """
    places = np.arange(len(words))
    for _ in range(ROUNDS):
        if not len(places):
            break
        order = np.lexsort((words[places], segment))
        w, s = words[places][order], segment[order]
        new = np.r_[True, (w[1:] != w[:-1]) | (s[1:] != s[:-1])]
        alone = np.empty(len(places), bool)
        alone[order] = new & np.r_[new[1:], True]
        kept = places[~alone]
        cuts = np.r_[True, (np.diff(kept) > 1) | (np.diff(segment[~alone]) != 0)][: len(kept)]
        part = np.cumsum(cuts) - 1
        long = np.bincount(part)[part] >= shortest if len(part) else np.empty(0, bool)
        settled = len(kept) == len(places) and long.all()
        places, segment = kept[long], part[long]
        if settled:
            break
    return places, segment


def _extent(same, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many steps from places a and b the words agree, at most ``room``:
    the largest power of two that fits is tried first."""
    done = np.zeros(len(a), np.int64)
    for bit in reversed(range(int(room.max(initial=0)).bit_length())):
        more = done + (1 << bit)
        fits = more <= room
        fits[fits] = same(a[fits], b[fits], more[fits])
        done = np.where(fits, more, done)
    return done


def scan_lags(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All maximal runs of one segment as rows (start, end, smallest period).

    A run of period q repeats at least q words at lag q, so one of these words
    stands at a multiple of q.  Each lag q is therefore tried at multiples of
    q only, about n ln n comparisons in all, and a hit is extended to both
    sides by hashes of whole stretches.
    """
    n = len(words)
    base = np.full(n + 1, 0x9E3779B97F4A7C15, np.uint64)
    base[0] = 1
    power = np.cumprod(base, dtype=np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(words) * power[:n], out=total[1:])

    def same(a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the stretches from a and from b, which is later, agree."""
        return (total[a + size] - total[a]) * power[b - a] == total[b + size] - total[b]

    found = []
    lags = np.arange(1, n // 2 + 1)
    tries = (n - 1) // lags
    ends = np.cumsum(tries)
    begins = ends - tries
    first = 0
    while first < len(lags):
        last = max(first + 1, int(np.searchsorted(ends, begins[first] + PAIRS, "right")))
        q, begin = (np.repeat(x[first:last], tries[first:last]) for x in (lags, begins - begins[first]))
        at = (np.arange(len(q)) - begin) * q
        first = last
        hit = words[at] == words[at + q]
        at, q = at[hit], q[hit]
        # Of the q words or more, half stand on one side of the multiple.
        half = (np.maximum(q, shortest - q) + 1) // 2
        right = at + q + half <= n
        right[right] = same(at[right], (at + q)[right], half[right])
        left = ~right & (at + 1 >= half)
        left[left] = same((at + 1 - half)[left], (at + 1 - half + q)[left], half[left])
        at, q = at[right | left], q[right | left]
        after = _extent(same, at, at + q, n - at - q)
        before = _extent(lambda a, b, size: same(a - size, b - size, size), at, at + q, at)
        start, end = at - before, at + q + after
        whole = end - start >= np.maximum(shortest, 2 * q)
        found.append(np.stack([start, end, q], axis=1)[whole])
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also repeats with multiples of its period.
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]


def find_runs(words: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """(start, end, period) of all runs in texts laid end to end, by start,
    then end.  ``words`` holds one number per word, and text i the words
    bounds[i]:bounds[i+1].

    A run is a stretch with smallest period q, of at least ``shortest`` and
    2 q words, that no neighbouring word of its text extends."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places, segment = split_by_frequency(words, texts, shortest)
    cuts = np.flatnonzero(np.diff(segment, prepend=-1, append=-1)) if len(segment) else np.zeros(1, np.int64)
    runs = [scan_lags(words[places[a:b]], shortest) + [places[a], places[a], 0] for a, b in zip(cuts[:-1], cuts[1:])]
    return np.concatenate(runs) if runs else np.empty((0, 3), np.int64)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, texts in text_chunks(batch.column("text")):
            buf = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
            starts, ends = word_places(buf)
            bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
            runs = find_runs(range_hashes(buf, starts, ends), bounds)
            drop = np.zeros(len(starts) + 1, np.int64)
            np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
            np.add.at(drop, runs[:, 1], -1)
            stays = np.cumsum(drop)[:-1] == 0
            own = np.searchsorted(runs[:, 0], bounds)
            listed, collapsed = [], []
            for i, text in enumerate(texts):
                a, b = own[i], own[i + 1]
                part = sorted(((s - bounds[i], e - s, p) for s, e, p in runs[a:b].tolist()), key=lambda r: (r[0], r[2]))
                listed.append([{"start": int(s), "length": n, "period": p} for s, n, p in part])
                words = text.split()
                if part:
                    words = [w for w, kept in zip(words, stays[bounds[i] : bounds[i + 1]].tolist()) if kept]
                collapsed.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(lo, hi - lo),
                    pa.array(listed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                    pa.array(collapsed, pa.string()),
                ],
                ["doc_id", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, the text's periodic ``runs`` in words, and the text ``collapsed``:
    its words joined by one space, without those that a run only repeats.

    Words are cut at ASCII white space and compared exactly; places count from
    0.  Runs come by start, then period, and may overlap.  NULL and empty
    texts have no runs and an empty collapsed text.  Rows are handled one by
    one, so repeated rows and NULL IDs come back as they are.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find, _RESULT)
