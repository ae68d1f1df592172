"""Removal of long byte strings that occur more than once in a collection.

Comparing every suffix of the collection at once would take one round for each
byte of its longest text. Instead, texts are cut into short overlapping reads
such that strings of the given length can only be equal at the same column of
two reads, and the column-wise construction runs on those: each round inserts
one symbol of every read, from the last column to the first, and updates the
order of the reads' suffixes and the common prefixes of neighbours. The
columns lie in an external file that is read once, in sequence.

A read belongs to an anchor: the byte run with the smallest hash in a window
of the given length. Equal windows have equal anchors at equal places, so
reads with different anchors need no comparison, and reads that are equal as a
whole are settled by counting them.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.scratch import Scratch
from feedmart.llm.words import hash_spans, mix, text_bytes

# Bytes of an anchor: a power of two.
ANCHOR = 32
_VALUE = mix(np.arange(1000, 1256, dtype=np.uint64))
_PLACE = np.uint64((1 << 26) - 1)
_PIECE = 1 << 25
_KEY = ["doc_id", "text_hash"]


def reads(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, bytes before the anchor, size, anchor hash and whole hash of each read of one text.

    The reads' windows of ``length`` bytes are all windows of the text, once each.
    """
    found = []
    for at in range(0, max(1, len(text) - length + 1), _PIECE):
        data = text[at : at + _PIECE + length - 1]
        if len(data) < length:
            continue
        run, width, factor = _VALUE[data], 1, 0x9E3779B97F4A7C15
        while width < ANCHOR:
            run = run[:-width] * np.uint64(factor) + run[width:]
            width, factor = 2 * width, factor * factor % (1 << 64)
        run = mix(run)
        # The leftmost smallest hash within each window, its place kept in the low bits.
        w, n = length - ANCHOR + 1, len(run)
        value = np.full(-(-n // w) * w, ~np.uint64(0))
        value[:n] = (run & ~_PLACE) | np.arange(n, dtype=np.uint64)
        ahead = np.minimum.accumulate(value.reshape(-1, w), axis=1).ravel()
        behind = np.minimum.accumulate(value.reshape(-1, w)[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(behind[: n - w + 1], ahead[w - 1 : n]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        size = np.r_[first[1:], len(anchor)] - first + length - 1
        found.append((first + at, anchor[first] - first, size, run[anchor[first]], hash_spans(data, first, first + size, _VALUE)))
    # The empty arrays keep the types: numpy would join signed and unsigned hashes as floats.
    found.append(tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _read_rows(length: int):
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            data, at = text_bytes(batch.column("text"))
            parts = [reads(data[a:b], length) for a, b in zip(at[:-1], at[1:], strict=True)]
            row = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            start, left, size, anchor, whole = (np.concatenate([p[i] for p in parts]) for i in range(5))
            own = [batch.column(c).take(pa.array(row)) for c in _KEY]
            rest = [start.astype(np.int64), left.astype(np.int16), size.astype(np.int16), anchor.view(np.int64), whole.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, rest)], names=[*_KEY, "start", "left", "size", "anchor", "whole"])

    return batches


def repeated_intervals(sizes: np.ndarray, lefts: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each read, the interval covered by strings of ``length`` bytes that another read has at the same column.

    ``data`` holds the reads end to end. Any two such strings of a read overlap
    in its anchor, so their union is one interval (empty if there is none).
    """
    n, middle = len(sizes), length - ANCHOR
    first = middle - lefts.astype(np.int64)
    last, offset = first + sizes, np.r_[0, np.cumsum(sizes, dtype=np.int64)[:-1]]
    low, high = np.full(n, 1 << 30, np.int64), np.zeros(n, np.int64)
    columns = int(last.max(initial=0))
    with tempfile.TemporaryFile() as file:
        for c in range(columns - 1, -1, -1):
            inside = (first <= c) & (c < last)
            symbol = np.full(n, 256, np.int16)
            symbol[inside] = data[offset[inside] + c - first[inside]]
            file.write(symbol.tobytes())
        file.seek(0)
        order, common = np.arange(n), np.zeros(n + 1, np.int32)
        for c in range(columns - 1, -1, -1):
            symbol = np.frombuffer(file.read(2 * n), np.int16)[order]
            moved = np.argsort(symbol, kind="stable")
            # Neighbours with equal symbols share one more than the least prefix between their old places.
            a, b = moved[:-1], moved[1:]
            equal = np.flatnonzero((symbol[a] == symbol[b]) & (symbol[a] < 256))
            spans = np.stack([a[equal] + 1, b[equal] + 1], axis=1).ravel()
            order, old, common = order[moved], common, np.zeros(n + 1, np.int32)
            if len(equal):
                common[equal + 1] = np.minimum.reduceat(old, spans)[::2] + 1
            hit = np.flatnonzero(common >= length)
            same = order[np.concatenate([hit - 1, hit])]
            low[same] = c
            high[same] = np.maximum(high[same], c + length)
    return np.where(high > 0, low - first, 0), np.where(high > 0, high - first, 0)


def _compare(length: int):
    """Compares all reads of a partition; returns intervals of those that counting has not settled."""

    def partition(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in it if b.num_rows]
        if not table:
            return
        table = pa.Table.from_batches(table).combine_chunks()
        data, _ = text_bytes(table.column("bytes").chunk(0))
        low, high = repeated_intervals(table.column("size").to_numpy(), table.column("left").to_numpy(), data, length)
        start, keep = table.column("start").to_numpy(), pa.array((high > 0) & ~table.column("settled").to_numpy())
        out = [*(table.column(c) for c in _KEY), pa.array(start + low), pa.array(start + high)]
        yield from pa.table(out, names=[*_KEY, "a", "b"]).filter(keep).to_batches()

    return partition


def _cut(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the bytes of each row's reads out of its text."""
    for batch in it:
        data, at = text_bytes(batch.column("text"))
        lists = batch.column("reads")
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        items = lists.flatten()
        start, size = at[row] + items.field("start").to_numpy(), items.field("size").to_numpy()
        pieces = pa.array([data[s : s + n].tobytes() for s, n in zip(start, size, strict=True)], pa.binary())
        names = ["start", "left", "size", "anchor", "settled"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(row)) for c in _KEY), *(items.field(c) for c in names), pieces], names=[*_KEY, *names, "bytes"]
        )


def _remove(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes each text's intervals and describes what is left."""
    for batch in it:
        data, at = text_bytes(batch.column("text"))
        removed, spans, kept = [], [], []
        for a, b, cuts in zip(at[:-1], at[1:], batch.column("cuts"), strict=True):
            text = data[a:b]
            if cuts.is_valid:
                step = np.zeros(len(text) + 1, np.int32)
                np.add.at(step, cuts.values.field("a").to_numpy(), 1)
                np.add.at(step, cuts.values.field("b").to_numpy(), -1)
                gone = np.cumsum(step[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.r_[False, gone[:-1]]).sum()))
                text = text[~gone]
            else:
                removed.append(0)
                spans.append(0)
            kept.append(text.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(at)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes (null as none); strings lie within one text but
    may repeat in the same one, and are judged on the input. Returns for each
    row doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept,
    the remaining bytes, which may break a character at a cut.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    found = texts.mapInArrow(_read_rows(length), "doc_id long, text_hash long, start long, left short, size short, anchor long, whole long")
    found = scratch.save(found, "reads")

    # Per anchor and whole read: how often, and whether the anchor has other reads too.
    wholes = found.groupBy("anchor", "whole").agg(F.count("*").alias("n"))
    anchors = wholes.groupBy("anchor").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"), F.max(F.when(F.col("n") == 1, 1).otherwise(0)).alias("open"))
    anchors = anchors.where("n > 1").select("anchor", (F.expr("kinds > 1 and open = 1")).alias("compare"))
    repeated = scratch.save(found.join(anchors, "anchor"), "repeated")
    scratch.drop("reads")
    wholes = repeated.groupBy("anchor", "whole").agg(F.count("*").alias("n"))
    settled = repeated.join(wholes.where("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    settled = settled.select(*_KEY, F.col("start").alias("a"), (F.col("start") + F.col("size")).alias("b"))

    # One of each kind of read, with its bytes, where an anchor has several kinds.
    kinds = repeated.where("compare").groupBy("anchor", "whole").agg(
        F.min(F.struct(*_KEY, "start", "left", "size")).alias("r"), (F.count("*") > 1).alias("settled")
    )
    kinds = kinds.select("r.*", "anchor", "settled").groupBy(*_KEY).agg(F.collect_list(F.struct("start", "left", "size", "anchor", "settled")).alias("reads"))
    pieces = texts.join(kinds, _KEY).mapInArrow(
        _cut, "doc_id long, text_hash long, start long, left short, size short, anchor long, settled boolean, bytes binary"
    )
    open_ = pieces.repartition("anchor").mapInArrow(_compare(length), "doc_id long, text_hash long, a long, b long")

    cuts = scratch.save(settled.union(open_), "cuts").groupBy(*_KEY).agg(F.collect_set(F.struct("a", "b")).alias("cuts"))
    out = texts.join(cuts, _KEY, "left").select("doc_id", "text", "cuts")
    out = out.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))
