"""Packing of tokenised documents into sequences of a fixed length.

Documents become token IDs, each ended by a separator; longer ones are cut.
The pieces are packed by online best fit over a bounded number of open
sequences: a piece goes where it leaves least space, and when too many
sequences are open the fullest is closed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm.common import durable, range_hashes, text_chunks
from cohortkit.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
# Sequences open at once; each task leaves at most so many partly filled.
OPEN_SEQUENCES = 1024
# Pieces packed by one task, about.
TASK_PIECES = 1_000_000
# Distinct words whose tokens a Python worker remembers.
KNOWN_WORDS = 1_000_000
# A character that is one token and hardly occurs in texts.
MARK = "\x01"


class WordTokens:
    """Token IDs of texts by a tokenizer that treats each run of characters
    between blanks alone, so each distinct run is tokenised once.

    Runs are remembered by 64-bit hashes in flat arrays, about 50 bytes each;
    two of a million runs have equal hashes with a chance of 1 in 30 million.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes, and the number under which each one's IDs are kept.
        self.hashes = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """The numbers of new words.  Many are tokenised as one text, a mark
        after each; the few that hold the mark themselves go alone."""
        marked = np.array([MARK in w for w in words])
        plain = [w for w in words if MARK not in w]
        joined = [f" {MARK} ".join([*plain[i : i + 256], ""]) for i in range(0, len(plain), 256)]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        marks = ids == self.mark
        sizes = np.diff(np.flatnonzero(marks), prepend=-1) - 1
        alone = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in words if MARK in w]
        sizes = np.concatenate((sizes, np.array([len(x) for x in alone], np.int64)))
        numbers = np.empty(len(words), np.int32)
        numbers[np.argsort(marked, kind="stable")] = np.arange(len(self.bounds) - 1, len(self.bounds) - 1 + len(words))
        self.ids = np.concatenate((self.ids, ids[~marks], np.array([*chain.from_iterable(alone)], np.uint32)))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes)))
        return numbers

    def _places(self, text: bytes, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each of the sorted distinct ``hashes`` is remembered; new ones
        are learned from the words text[start:end]."""
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        if new.any():
            numbers = self._learn([text[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            self.hashes = np.insert(self.hashes, place[new], hashes[new])
            self.numbers = np.insert(self.numbers, place[new], numbers)
        return place + np.cumsum(new) - new

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The IDs of each UTF-8 text."""
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        text = b"\n".join([*texts, b""])
        buf = np.frombuffer(text, np.uint8)
        edges = np.flatnonzero(np.diff((buf == ord(" ")) | (buf == ord("\n")), prepend=True))
        starts, ends = edges[::2], edges[1::2]
        hashes, sample, at = np.unique(range_hashes(buf, starts, ends), return_index=True, return_inverse=True)
        place = self._places(text, hashes, starts[sample], ends[sample])
        number = self.numbers[place][at]
        first, size = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        through = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(first - through[:-1], size) + np.arange(through[-1])]
        later = np.cumsum([len(t) + 1 for t in texts])[:-1]
        return np.split(ids, through[np.searchsorted(starts, later)])


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    """One per Python worker, which keeps its words from task to task."""
    # Spark runs a task per core, so the tokenizer starts no threads of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def _pieces(path: str, most: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(path)
        for batch in batches:
            docs = batch.column("doc_id")
            for lo, hi, texts in text_chunks(batch.column("text")):
                rows = []
                for i, ids in enumerate(tokens.encode(texts)):
                    ids = np.append(ids, np.uint32(SEPARATOR)).astype("<u4")
                    rows += [(i, p, s, len(part := ids[s : s + most]), zlib.crc32(part.tobytes())) for p, s in enumerate(range(0, len(ids), most))]
                at, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [docs.slice(lo, hi - lo).take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def best_fit(lengths: Iterable[int], capacity: int, open_bins: int) -> Iterator[tuple[int, int]]:
    """The bin (from 0) and the offset in it of each length, in order.

    Open bins lie in stacks by free space, and a bit per non-empty stack
    finds the tightest fit.  At ``open_bins`` the fullest bin is closed.
    """
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = opened = count = 0
    for length in lengths:
        fitting = used >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = stacks[free].pop()
            if not stacks[free]:
                used ^= 1 << free
        else:
            free, number = capacity, count
            count += 1
            opened += 1
        yield number, capacity - free
        free -= length
        if not free:
            opened -= 1
            continue
        if not stacks[free]:
            used |= 1 << free
        stacks[free].append(number)
        if opened > open_bins:
            fullest = (used & -used).bit_length() - 1
            stacks[fullest].pop()
            if not stacks[fullest]:
                used ^= 1 << fullest
            opened -= 1


def _pack(capacity: int, open_bins: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[int] = []

        def lengths() -> Iterator[int]:
            while True:
                yield waiting.pop()

        packed = best_fit(lengths(), capacity, open_bins)
        for batch in batches:
            places = []
            for length in batch.column("length").to_pylist():
                waiting.append(length)
                places.append(next(packed))
            numbers, offsets = np.array(places, np.int64).reshape(-1, 2).T
            task = batch.column("task").to_numpy()
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(task * (1 << 40) + numbers), pa.array(offsets.copy())], [*names, "sequence_id", "offset"])

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and the
    sequence and offset it got.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read.  A NULL or empty text is its separator alone.  Only pieces of whole
    documents or of ``capacity`` tokens are made.  Packing moves narrow rows
    to as many tasks as there are :data:`TASK_PIECES`, in an order set by a
    hash, so no key gathers in one of them.
    """
    pieces = durable(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long"))
    tasks = 1 + pieces.count() // TASK_PIECES
    dealt = pieces.withColumn("order", F.xxhash64("doc_id", "piece"))
    dealt = dealt.withColumn("task", F.pmod("order", F.lit(tasks))).repartition(tasks, "task").sortWithinPartitions("order", "ids_crc32")
    # Tasks that meet in one partition keep their numbers apart by partition.
    dealt = dealt.withColumn("task", F.spark_partition_id().cast("long"))
    return dealt.drop("order").mapInArrow(_pack(capacity, OPEN_SEQUENCES), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
