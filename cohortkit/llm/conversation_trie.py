"""The tree of shared conversation openings: how many conversations start with
the same turns, and how many words a model need not read twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import SPACES, durable

# Turns compared at once while sorting, and turns of a shard on average.
COLUMNS = 16
SHARD_TURNS = 1 << 20
# IDs of one stretch of numbers that are joined into one text.
STRETCH = 1 << 16

_PAD = np.iinfo(np.int64).min
_CELLS = ["n_convs", "least", "n_children", "n_leaves", "saved_tokens"]
# What a shard knows: 'node' is final, 'open' may go on in the next shard, and
# 'end' says where a conversation ends.  A node that is open is named by
# shard, side and depth, since its smallest conversation isn't known yet.
_PARTS = "kind string, shard long, side long, depth long, conv_id long, node_conv_id long, a long, b long, words long, " + ", ".join(f"{c} long" for c in _CELLS)
_PART_SCHEMA = pa.schema([(c.split()[0], pa.string() if "string" in c else pa.int64()) for c in _PARTS.split(", ")])


class _Sequences:
    """Sequences of turns: row i has the cells first[i]:first[i]+length[i]."""

    def __init__(self, length: np.ndarray, turns: dict[str, np.ndarray], cells: dict[str, np.ndarray]):
        self.length, self.first = length, np.cumsum(length) - length
        self.turns, self.cells = turns, cells

    def matrix(self, rows: np.ndarray, depth: int, name: str) -> np.ndarray:
        """The turns depth:depth+COLUMNS of some rows, padded to one width."""
        columns = depth + np.arange(COLUMNS)
        inside = columns < self.length[rows, None]
        return np.where(inside, self.turns[name][np.where(inside, self.first[rows, None] + columns, 0)], _PAD)

    def order(self) -> np.ndarray:
        """Rows by their turns, a sequence before those that continue it."""
        order = np.lexsort((self.length,))
        place, group = np.arange(len(order)), np.zeros(len(order), np.int64)
        depth = 0
        while len(place):
            rows = order[place]
            ids = [self.matrix(rows, depth, name) for name in ("a", "b")]
            by = np.lexsort([m[:, j] for j in reversed(range(COLUMNS)) for m in reversed(ids)] + [group])
            order[place] = rows[by]
            new = np.diff(group[by], prepend=-1) != 0
            for m in ids:
                new[1:] |= (m[by][1:] != m[by][:-1]).any(axis=1)
            depth += COLUMNS
            goes_on = self.length[order[place]] >= depth
            place, group = place[goes_on], np.cumsum(new)[goes_on]
        return order

    def starts(self, order: np.ndarray) -> list[np.ndarray]:
        """For each depth the places in ``order`` where a node starts."""
        found, place, carried = [], np.arange(len(order)), np.zeros(len(order), bool)
        carried[:1] = True
        for depth in range(0, int(self.length.max()), COLUMNS):
            rows = order[place]
            changed = np.zeros((len(rows), COLUMNS), bool)
            for name in ("a", "b"):
                m = self.matrix(rows, depth, name)
                changed[1:] |= m[1:] != m[:-1]
            # A node starts where this turn or any before it changes.
            changed[:, 0] |= carried
            np.logical_or.accumulate(changed, axis=1, out=changed)
            found += [place[changed[:, j] & (self.length[rows] > depth + j)] for j in range(COLUMNS)]
            goes_on = self.length[rows] > depth + COLUMNS
            # Rows left out lie between nodes, so the next row starts a new one.
            place, carried = place[goes_on], changed[goes_on, -1]
        return found[: int(self.length.max())]

    def nodes(self, open_ends: bool) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
        """(depth, columns) of all nodes, the deepest first.

        ``start`` and ``node_of`` say where a node starts and which node each
        place belongs to; ``side`` is 0 for the node of the first row, 1 for
        that of the last and -1 for others.  With ``open_ends`` the nodes of
        these two rows are unfinished and not counted in their parents.
        """
        order = self.order()
        sums = {c: np.zeros(len(order), np.int64) for c in _CELLS[2:]}
        starts = self.starts(order)
        for depth in reversed(range(len(starts))):
            start, place = starts[depth], np.flatnonzero(self.length[order] > depth)
            cell, cut = self.first[order[place]] + depth, np.searchsorted(place, start)
            node = {"start": start, "place": place, "node_of": np.repeat(np.arange(len(start)), np.diff(cut, append=len(place))), "row": order[place]}
            node["n_convs"] = np.add.reduceat(self.cells["n_convs"][cell], cut)
            node["least"] = np.minimum.reduceat(self.cells["least"][cell], cut)
            for c, below in sums.items():
                node[c] = np.add.reduceat(self.cells[c][cell] + below[place], cut)
                below[:] = 0
            for name, values in self.turns.items():
                node[name] = values[cell[cut]]
            node["side"] = np.full(len(start), -1)
            if open_ends:
                node["side"][-1:] = np.where(place[-1] == len(order) - 1, 1, -1)
                node["side"][:1] = np.where(place[0] == 0, 0, node["side"][:1])
            done = node["side"] < 0
            # What a finished node adds to its parent, itself included.
            node["n_leaves"] += done & (node["n_children"] == 0)
            node["saved_tokens"] += np.where(done, (node["n_convs"] - 1) * node["words"], 0)
            sums["n_children"][start[done]] = 1
            sums["n_leaves"][start[done]] = node["n_leaves"][done]
            sums["saved_tokens"][start[done]] = node["saved_tokens"][done]
            yield depth, node


def _table(kind: str, n: int, **columns) -> pa.RecordBatch:
    """Rows of one kind; columns that it does not have are NULL."""
    arrays = []
    for field in _PART_SCHEMA:
        value = kind if field.name == "kind" else columns.get(field.name)
        arrays.append(pa.nulls(n, field.type) if value is None else pa.array(np.broadcast_to(value, n), field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=_PART_SCHEMA)


def _finished(depth: int, node: dict, parent: dict | None, shard: int) -> pa.RecordBatch:
    """The finished nodes, each with its parent's conversation or, where the
    parent is unfinished, its shard and side."""
    keep = node["side"] < 0
    columns = {c: node[c][keep] for c in _CELLS[2:] + ["n_convs"]}
    if parent is not None:
        up = np.searchsorted(parent["start"], node["start"][keep], "right") - 1
        columns |= {"node_conv_id": parent["least"][up], "side": parent["side"][up]}
    return _table("node", int(keep.sum()), shard=shard, depth=depth, conv_id=node["least"][keep], **columns)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of sorted conversations."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    turns = table["turns"].combine_chunks()
    length = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = turns.flatten()
    conv = table["conv_id"].to_numpy()
    zero = np.zeros(len(flat), np.int64)
    cells = {"n_convs": zero + 1, "least": np.repeat(conv, length), **{c: zero for c in _CELLS[2:]}}
    rows = _Sequences(length, {n: flat.field(n).to_numpy(zero_copy_only=False) for n in ("a", "b", "words")}, cells)
    shard, below = int(table["shard"][0].as_py()), None
    for depth, node in rows.nodes(open_ends=True):
        if below is not None:
            yield _finished(depth + 1, below, node, shard)
        ends = length[node["row"]] == depth + 1
        of = node["node_of"][ends]
        yield _table("end", int(ends.sum()), shard=shard, side=node["side"][of], depth=depth, conv_id=conv[node["row"][ends]], node_conv_id=node["least"][of])
        # The last row's path is sent whole, so that it can be sorted; what
        # it shares with the first row's is counted there.
        last = node["place"][-1] == len(conv) - 1
        for side, at in ((0, 0), (1, -1)):
            if node["side"][at] == side or (side and last and len(conv) > 1):
                counted = node["side"][at] == side
                values = {c: node[c][at] if counted else 0 for c in _CELLS}
                values["least"] = node["least"][at]
                yield _table("open", 1, shard=shard, side=side, depth=depth, **{n: node[n][at] for n in rows.turns}, **values)
        below = node


def _recombine(paths: pa.Table) -> pa.Table:
    """Finish the nodes at the borders of shards, given the first and last
    path of each shard; 'open' rows name the conversation of each."""
    paths = paths.sort_by([("shard", "ascending"), ("side", "ascending"), ("depth", "ascending")])
    get = {c: paths[c].to_numpy() for c in ("shard", "side", "depth", "a", "b", "words", *_CELLS)}
    first = np.flatnonzero(get["depth"] == 0)
    rows = _Sequences(np.diff(first, append=len(paths)), {n: get[n] for n in ("a", "b", "words")}, {c: get[c] for c in _CELLS})
    out, below = [], None
    for depth, node in rows.nodes(open_ends=False):
        if below is not None:
            out.append(_finished(depth + 1, below, node, -1))
        path = first[node["row"]]
        out.append(_table("open", len(path), shard=get["shard"][path], side=get["side"][path], depth=depth, node_conv_id=node["least"][node["node_of"]]))
        below = node
    return pa.Table.from_batches([*out, _finished(0, below, None, -1)])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all openings of conversations, as (nodes, ends).

    ``turns`` holds conv_id, turn, role and text.  A conversation is its turns
    by number, NULL first; turns of one number come in a fixed order.  NULL
    roles and texts count as empty, rows without a conv_id are left out, and
    repeated rows are turns like others.  ``conversations`` may list further
    IDs (conv_id), which have no turns.

    Each distinct sequence of a conversation's first turns is a node, from the
    root of depth 0; its members are the conversations that start with it.
    nodes: conv_id (smallest member) and depth, which name the node,
    parent_conv_id (NULL for the root), n_convs, n_children, n_leaves
    (childless nodes in its subtree) and saved_tokens (words of the subtree's
    last turns that members repeat).  ends: conv_id of each conversation with
    the node (node_conv_id, depth) of all its turns.  Without conversations
    both are empty.

    Conversations are sorted by their turns, known by two 64-bit hashes, and
    cut into ranges, copies too, so no task gets a whole crowd.  Each range
    finishes all nodes but those on its first and last path.  These paths, two
    for each range, are then finished together.  A single conversation is
    handled as one row of numbers.
    """
    spark = turns.sparkSession
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    words = F.size(F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != ""))
    turn = F.struct(
        F.greatest(F.xxhash64(role, text), F.lit(int(_PAD) + 1)).alias("a"),
        F.greatest(F.xxhash64(F.lit(1), text, role), F.lit(int(_PAD) + 1)).alias("b"),
        words.cast("long").alias("words"),
    )
    numbered = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn.alias("said")).alias("t"))
    if conversations is not None:
        numbered = numbered.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    root = F.array(F.struct(*(F.lit(0).cast("long").alias(n) for n in ("a", "b", "words"))))
    said = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["said"])
    whole = durable(numbered.groupBy("conv_id").agg(F.concat(root, said).alias("turns")))
    total = whole.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TURNS + 1)
    dealt = whole.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id().cast("long"))
    parts = durable(dealt.mapInArrow(_shard, _PARTS))

    border = durable(parts.where("kind = 'open'").groupBy("kind").applyInArrow(_recombine, _PARTS))
    names = border.where("kind = 'open'").select("shard", "side", "depth", F.col("node_conv_id").alias("named"))
    known = F.when(F.col("side") >= 0, F.col("named")).otherwise(F.col("node_conv_id"))
    inner = parts.where("kind = 'node'").withColumn("up", F.col("depth") - 1)
    inner = inner.join(names.withColumnRenamed("depth", "up"), ["shard", "side", "up"], "left").withColumn("parent_conv_id", known)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = inner.select(columns).union(border.where("kind = 'node'").withColumnRenamed("node_conv_id", "parent_conv_id").select(columns))
    ends = parts.where("kind = 'end'").join(names, ["shard", "side", "depth"], "left").select("conv_id", known.alias("node_conv_id"), "depth")
    return nodes, ends


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, running = None, None
    for batch in batches:
        done = []
        for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
            if (conv, depth) == key:
                running.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, running.hexdigest()))
            key, running = (conv, depth), hashlib.sha256(ids.encode())
        yield _digests(done)
    if key:
        yield _digests([(*key, running.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv, depth, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())], ["conv_id", "depth", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """conv_id, depth and ends_sha256 of each node where conversations end: the
    SHA-256 of their IDs in ascending order, joined by commas.

    IDs are first joined per stretch of numbers, which bounds each text; the
    stretches of a node then stream through one digest."""
    stretch = F.floor(F.col("conv_id") / STRETCH)
    joined = ends.groupBy("node_conv_id", "depth", stretch.alias("stretch")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    node = [F.col("node_conv_id").alias("conv_id"), F.col("depth")]
    ordered = joined.select(*node, "stretch", "ids").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "stretch")
    return ordered.select("conv_id", "depth", "ids").mapInArrow(_digest, "conv_id long, depth long, ends_sha256 string")
