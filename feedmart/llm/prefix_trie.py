"""What conversations share: the trie of their common beginnings, in balanced parentheses.

Every distinct sequence of first turns is a node. Distinct conversations are
sorted, so that each subtree is one stretch of them, and cut into shards of
bounded size. A shard is encoded as parentheses, one pair around each subtree,
with the smallest excess of every block and of groups of blocks. Those find
where each node closes; ranks and cumulative arrays then give the leaves and
the savings of its subtree. Nodes on the first and last conversation of a shard
may go on in others. Only these spines, two conversations a shard, are merged
in one more trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.scratch import Scratch
from feedmart.llm.words import text_bytes

# Turns of one shard; the longest conversation may exceed it.
SHARD = 1 << 20
BLOCK = 32
# Bytes that stand for one turn in a path: a 128-bit hash and the text's size.
TURN = 24
_FAR = np.iinfo(np.int64).max
_NOBODY = hashlib.sha256(b"").hexdigest()


class Parentheses:
    """A balanced sequence of parentheses that finds the partner of each open one."""

    def __init__(self, is_open: np.ndarray):
        self.excess = np.full(-(-len(is_open) // BLOCK) * BLOCK + 1, _FAR)
        self.excess[: len(is_open)] = np.cumsum(np.where(is_open, 1, -1))
        level = self.excess[:-1].reshape(-1, BLOCK).min(axis=1)
        levels = []
        while len(level) > 1:
            levels.append(np.append(level, [_FAR] * (len(level) % 2)))
            level = levels[-1].reshape(-1, 2).min(axis=1)
        levels.append(level)
        self.least = np.concatenate(levels)
        self.base = np.cumsum([0, *map(len, levels)])

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where each of the open parentheses at the given places closes."""
        goal = self.excess[at] - 1
        at = self._scan(at + 1, goal)
        far = np.flatnonzero(self.excess[at] != goal)
        at[far] = self._block(at[far] // BLOCK, goal[far]) * BLOCK
        return self._scan(at, goal)

    def _scan(self, at: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """Each place moved on to where the excess is its goal, or else to the next block."""
        move = np.flatnonzero(self.excess[at] != goal)
        while len(move):
            at[move] += 1
            move = move[(at[move] % BLOCK > 0) & (self.excess[at[move]] != goal[move])]
        return at

    def _block(self, block: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first block from the given one on whose smallest excess reaches the goal."""
        level = np.zeros_like(block)
        while (late := self.least[self.base[level] + block] > goal).any():
            odd = late & (block % 2 == 1)
            block = np.where(odd, (block + 1) // 2, block + late)
            level += odd
        while (inner := level > 0).any():
            level -= inner
            left = np.where(inner, 2 * block, block)
            block = left + (inner & (self.least[self.base[level] + left] > goal))
        return block


class Trie:
    """The trie of sorted distinct paths. Nodes are numbered in the order in which they open, the root being 0."""

    def __init__(self, turns: np.ndarray, first: np.ndarray):
        """``turns`` holds the paths end to end, a row for each turn; ``first`` where each path starts, plus the end."""
        size = np.diff(first)
        shared = self._shared(turns, first, size)
        opened = size - shared
        opened[0] += 1
        closed = np.r_[0, size[:-1] - shared[1:], size[-1] + 1]
        is_open = np.repeat(np.arange(2 * len(size) + 1) % 2 == 1, np.stack([closed, np.r_[opened, 0]], axis=1).ravel()[:-1])
        pairs, opens = Parentheses(is_open), np.flatnonzero(is_open)
        close = pairs.find_close(opens)
        self.depth = pairs.excess[opens] - 1
        self.path = np.repeat(np.arange(len(size)), opened)
        self.end = np.cumsum(opened) - 1
        self.after = np.cumsum(is_open)[close]
        self.leaf = close == opens + 1
        # Nodes by depth, then number: finds ancestors by their depth.
        self._key = np.sort(self.depth * len(opens) + np.arange(len(opens)))
        self.turn = first[self.path] + self.depth - 1
        self.parent = self.ancestor(np.arange(1, len(opens)), self.depth[1:] - 1)

    @staticmethod
    def _shared(turns: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How many first turns each path has in common with the one before it."""
        out = np.minimum(size[1:], size[:-1])
        row = np.repeat(np.arange(len(out)), out)
        k = np.arange(len(row)) - np.repeat(np.cumsum(out) - out, out)
        differ = (turns[first[1:-1][row] + k] != turns[first[:-2][row] + k]).any(axis=1)
        np.minimum.at(out, row[differ], k[differ])
        return np.r_[0, out]

    def ancestor(self, node: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The nodes above the given ones, or they themselves, at the given depths."""
        n = len(self.depth)
        return self._key[np.searchsorted(self._key, depth * n + node, "right") - 1] % n

    def below(self, values: np.ndarray) -> np.ndarray:
        """Per node, the sum of the values of its subtree, itself included."""
        total = np.r_[0, np.cumsum(values)]
        return total[self.after] - total[:-1]

    def children(self, among: np.ndarray) -> np.ndarray:
        """Per node, how many of its children are marked."""
        return np.bincount(self.parent[among[1:]], minlength=len(self.depth))


_PARTIAL = "shard long, side int, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
_NODE = f"{_PARTIAL}, parent_conv_id long"


def _turns(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(paths)
    return data.view(">u8").reshape(-1, TURN // 8).astype(np.int64), at // TURN


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: c if isinstance(c, pa.Array) else pa.array(c) for name, c in columns.items()})


def _shard_nodes(shard: int, table: pa.Table) -> pa.RecordBatch:
    """Finished nodes of one shard (side null) and what it knows of the nodes on its spines (side 0 and 1)."""
    table = table.combine_chunks()
    turns, first = _turns(table.column("path").chunk(0))
    trie = Trie(turns, first)
    n = len(trie.depth)
    ids, at_end = table.column("conv_id").to_numpy(), np.zeros(n, np.int64)
    at_end[trie.end] = table.column("n").to_numpy()
    n_convs = trie.below(at_end)
    # A subtree is a stretch of paths.
    stretch = np.stack([trie.path, trie.path[trie.after - 1] + 1], axis=1).ravel()
    conv_id = np.minimum.reduceat(np.append(ids, _FAR), stretch)[::2]
    digest = np.full(n, -1)
    digest[trie.end] = np.arange(len(ids))

    spines = [trie.ancestor(np.full(d + 1, e), np.arange(d + 1)) for e, d in zip(trie.end[[0, -1]], trie.depth[trie.end[[0, -1]]], strict=True)]
    side = np.full(n, -1)
    side[spines[1]] = 1
    side[spines[0]] = 0
    inner = side < 0
    size = np.where(trie.depth > 0, turns[np.maximum(trie.turn, 0), 2] if len(turns) else 0, 0)
    n_leaves = trie.below(trie.leaf & inner)
    saved = trie.below(np.where(inner, (n_convs - 1) * size, 0))
    n_children = trie.children(inner)

    # Finished nodes, then the first path's nodes, then the last path's; what both share counts once.
    spines = spines[: min(2, len(ids))]
    node = np.concatenate([np.flatnonzero(inner), *spines])
    of = np.concatenate([np.full(inner.sum(), -1), *[np.full(len(s), i) for i, s in enumerate(spines)]])
    again = (of == 1) & (side[node] == 0)
    parent = np.r_[0, trie.parent][node]
    known = inner[parent] & (of < 0)
    path = np.where(trie.depth > 0, trie.turn, 0)[node]
    ends = table.column("ends_sha256").chunk(0).take(pa.array(digest[node], mask=(digest[node] < 0) | again))
    return _batch({
        "shard": np.full(len(node), shard),
        "side": pa.array(of, pa.int32(), mask=of < 0),
        "depth": trie.depth[node].astype(np.int32),
        "conv_id": conv_id[node],
        **{name: np.where(again, 0, v[node]) for name, v in (("n_convs", n_convs), ("n_children", n_children), ("n_leaves", n_leaves), ("saved_bytes", saved))},
        "ends_sha256": ends,
        "parent_conv_id": pa.array(conv_id[parent], mask=~known),
        "parent_side": pa.array(side[parent].astype(np.int32), mask=known | (of >= 0)),
        **{f"turn{i}": turns[path, i] if len(turns) else np.zeros(len(node), np.int64) for i in range(3)},
    })


def _shards(limit: int):
    """Encode the sorted paths of one partition, a bounded number of turns at a time."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in it:
            held.append(batch)
            size += text_bytes(batch.column("path"))[1][-1] // TURN + len(batch)
            if size >= limit:
                yield _shard_nodes(shard, pa.Table.from_batches(held))
                shard, held, size = shard + 1, [], 0
        if size:
            yield _shard_nodes(shard, pa.Table.from_batches(held))

    return batches


def _merge_spines(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final values of every row of the shards' spines, given in order; side is null where a node was seen before."""
    held = list(it)
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    depth = table.column("depth").to_numpy().astype(np.int64)
    start = np.flatnonzero(depth == 0)
    size = np.diff(np.r_[start, len(depth)])
    turns = np.stack([table.column(f"turn{i}").to_numpy() for i in range(3)], axis=1)
    trie = Trie(turns[depth > 0], np.r_[0, np.cumsum(size - 1)])
    node = trie.ancestor(np.repeat(trie.end, size), depth)

    def total(name: str) -> np.ndarray:
        out = np.zeros(len(trie.depth), np.int64)
        np.add.at(out, node, table.column(name).to_numpy())
        return out

    conv_id = np.full(len(trie.depth), _FAR)
    np.minimum.at(conv_id, node, table.column("conv_id").to_numpy())
    n_convs, inner = total("n_convs"), total("n_children")
    text = np.zeros(len(trie.depth), np.int64)
    text[node] = np.where(depth > 0, turns[:, 2], 0)
    ends = table.column("ends_sha256").chunk(0)
    known = np.flatnonzero(ends.is_valid())
    digest = np.full(len(trie.depth), -1)
    digest[node[known]] = known
    values = {
        "conv_id": conv_id,
        "n_convs": n_convs,
        "n_children": inner + trie.children(np.ones(len(inner), bool)),
        "n_leaves": total("n_leaves") + trie.below(trie.leaf & (inner == 0)),
        "saved_bytes": total("saved_bytes") + trie.below((n_convs - 1) * text),
    }
    first = np.zeros(len(node), bool)
    first[np.unique(node, return_index=True)[1]] = True
    yield _batch({
        "shard": table.column("shard").chunk(0),
        "side": table.column("side").chunk(0),
        "depth": table.column("depth").chunk(0),
        **{name: v[node] for name, v in values.items()},
        "ends_sha256": ends.take(pa.array(digest[node], mask=digest[node] < 0)),
        "parent_conv_id": pa.array(np.r_[0, conv_id[trie.parent]][node], mask=depth == 0),
        "first": first,
    })


def _digests(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest id, number and digest of the ids of each path, from sorted pieces of its list of ids."""
    path, first, n, digest = None, 0, 0, hashlib.sha256()
    for batch in it:
        done = []
        for key, piece, count, low in zip(*(batch.column(c).to_pylist() for c in ("path", "ids", "n", "conv_id")), strict=True):
            if key == path:
                digest.update(b",")
            else:
                if path is not None:
                    done.append((first, n, digest.hexdigest()))
                path, first, n, digest = key, low, 0, hashlib.sha256()
            digest.update(piece.encode())
            n += count
        yield _digest_rows(done)
    if path is not None:
        yield _digest_rows([(first, n, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for every distinct sequence of first turns, with what the conversations that begin with it share.

    ``messages`` holds (conv_id, turn, role, text), other columns are ignored. A
    conversation's turns are ordered by ``turn``, null first; rows with equal
    ``turn`` keep an order that depends on their contents alone. A null role or
    text reads as empty. ``conversations`` (conv_id) may name conversations that
    have no messages. Rows without a conv_id belong to no conversation and are
    left out. Returns

    * conv_id and depth: the smallest conversation that begins with the turns,
      and their number; together they name the node. The root has depth 0;
    * parent_conv_id: the same of the node above (at depth - 1), null for the root;
    * n_convs: conversations that begin with the turns;
    * n_children, and n_leaves: nodes of the subtree without children;
    * saved_bytes: UTF-8 bytes of text that need not be repeated if every turn of
      the subtree is kept once;
    * ends_sha256: SHA-256 of the ids, ascending and joined by commas, of the
      conversations that end here.

    Without any conversation there are no rows. The turns of one conversation
    are held by one task as 24 bytes each; texts are not moved.
    """
    scratch = Scratch(messages.sparkSession, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct("turn", F.concat(hashed, F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0")).alias("hex"))
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    path = F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["hex"], ""))
    paths = scratch.save(rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path")), "paths")

    # The ids of one path, in pieces of bounded length: ids are distinct.
    pieces = paths.groupBy(F.md5("path").alias("path"), F.shiftright("conv_id", 13).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("n"),
        F.min("conv_id").alias("conv_id"),
    )
    ends = pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(_digests, "conv_id long, n long, ends_sha256 string")
    distinct = paths.join(ends, "conv_id").repartitionByRange("path").sortWithinPartitions("path")

    turns = "turn0 long, turn1 long, turn2 long"
    nodes = scratch.save(distinct.mapInArrow(_shards(shard), f"{_NODE}, parent_side int, {turns}"), "nodes")
    spines = nodes.where("side is not null").repartition(1).sortWithinPartitions("shard", "side", "depth")
    spines = scratch.save(spines.mapInArrow(_merge_spines, f"{_NODE}, first boolean"), "spines")
    scratch.drop("paths")

    inner = nodes.where("side is null")
    parents = spines.select("shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    hung = inner.where("parent_side is not null").join(parents, ["shard", "parent_side", "depth"]).withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    columns.append(F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256"))
    parts = [part.select(*columns) for part in (inner.where("parent_side is null"), hung, spines.where("first"))]
    return parts[0].union(parts[1]).union(parts[2])
