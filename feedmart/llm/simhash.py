"""Near-duplicate documents by SimHash, their fingerprints compared bit-sliced.

A fingerprint bit is set if more than half of the hashes of a document's word
shingles have it set. Fingerprints link if they differ in few bits. Their 64
bits are split into radius + 2 pieces; linked fingerprints agree in at least
two of them, so it is enough to compare fingerprints that agree in a pair of
pieces. Where very many agree, they are split once more on their other bits in
the same way, which with a radius of 2 leaves at most 2^16 in a group.

Within a group, bit planes are stored vertically: one 64-bit word holds one bit
of 64 fingerprints. Carry-save counters of bitwise operations keep 64 distances
at once, and 64 fingerprints are abandoned as soon as all exceed the radius.
Each group reports one star of links for each component, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.components import connected_components
from feedmart.llm.scratch import Scratch
from feedmart.llm.words import text_bytes, word_spans

SEED = 42
# Groups with more fingerprints are split on further bits.
GROUP = 4096
# Members whose groups are compared together.
MEMBERS = 1 << 16
# Comparisons of one fingerprint with 64 others that are carried through the planes together.
CELLS = 1 << 15
# Planes between two looks at which comparisons are still open.
LOOK = 8
_ALL = ~np.uint64(0)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes."""
    count = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """SimHash of every text over its ``words``-word shingles, repeats included, in lower case (A-Z)."""
    data, at = text_bytes(texts)
    first, starts, ends = word_spans(data, at)
    # Each word with one space after it, so that a shingle is one slice.
    size = ends - starts + 1
    to = np.r_[0, np.cumsum(size)]
    line = np.full(to[-1], 0x20, np.uint8)
    inside = np.ones(to[-1], bool)
    inside[to[1:] - 1] = False
    line[inside] = _LOWER[data[np.arange(inside.sum()) + np.repeat(starts - to[:-1] + np.arange(len(starts)), size - 1)]]
    text, digest = line.tobytes(), xxhash.xxh64_intdigest
    out = np.zeros(len(texts), np.uint64)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if a < b:
            k = min(words, b - a)
            begin, end = to[a : b - k + 1].tolist(), (to[a + k : b + 1] - 1).tolist()
            hashes = (digest(text[x:y], SEED) for x, y in zip(begin, end, strict=True))
            out[i] = _majority(np.fromiter(hashes, np.uint64, len(begin)))
    return out


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed 64-bit integer."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = pa.array(fingerprints(batch.column("text"), words).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), found], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, fingerprint long")


def agreement_masks(bits: list[int], radius: int) -> list[int]:
    """Masks of which one at least covers equal bits of any two numbers that differ in ``radius`` of ``bits``."""
    pieces = np.array_split(bits, radius + 2)
    return [sum(1 << int(b) for b in np.concatenate(pair)) for pair in combinations(pieces, 2)]


def close_pairs(values: np.ndarray, first: np.ndarray, last: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places of ``values`` that differ in at most ``radius`` bits, a part at a time.

    Value i is compared with the values from ``first[i]`` to before ``last[i]``.
    """
    n = -(-len(values) // 64)
    bits = np.zeros((64, n * 64), np.uint8)
    bits[:, : len(values)] = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    width = radius.bit_length()

    # One cell compares one value with the 64 values of one word.
    low, count = first // 64, np.where(last > first, (last - 1) // 64 - first // 64 + 1, 0)
    total = np.r_[0, np.cumsum(count)]
    for at in range(0, int(total[-1]), CELLS):
        cell = np.arange(at, min(at + CELLS, int(total[-1])))
        row = np.searchsorted(total, cell, "right") - 1
        word = low[row] + cell - total[row]
        # Counters start so that they overflow once more than ``radius`` bits differ.
        start = (1 << width) - 1 - radius
        counters = [np.full(len(cell), _ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
        over = np.zeros(len(cell), np.uint64)
        for plane in range(64):
            carry = planes[plane][word] ^ np.where(bits[plane][row], _ALL, np.uint64(0))
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if plane % LOOK == LOOK - 1:
                live = over != _ALL
                row, word, over, counters = row[live], word[live], over[live], [c[live] for c in counters]
        near = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        i, j = np.nonzero(near)
        a, b = row[i], word[i] * 64 + j
        use = (b >= first[a]) & (b < last[a])
        yield a[use], b[use]


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union-find over arrays: each value's root once the pairs are linked, the smallest place of its component."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _group_links(radius: int):
    """Links within the groups of each batch: every member with the first one of its component."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            size = batch.column("members").value_lengths().to_numpy()
            # Many small groups are compared together, up to a bounded number of members.
            part = np.cumsum(size) // MEMBERS
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(size)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                members = batch.column("members").slice(i, j - i).flatten()
                ids = members.field("id").to_numpy()
                values = members.field("fingerprint").to_numpy().view(np.uint64)
                end = np.repeat(np.cumsum(size[i:j]), size[i:j])
                place = np.arange(len(ids))
                parent = place.copy()
                for a, b in close_pairs(values, place + 1, end, radius):
                    parent = _join(parent, a, b)
                linked = parent != place
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[parent[linked]])], names=["a", "b"])

    return batches


def _masked(masks: Column) -> Column:
    """One (mask, value) per mask, the value being the fingerprint's bits under the mask."""
    return F.explode(F.transform(masks, lambda m: F.struct(m.alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("value"))))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, scratch: Scratch, radius: int, group: int = GROUP) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that connect all that differ in ``radius`` bits or fewer."""
    masks = agreement_masks(list(range(64)), radius)
    finer = {m: agreement_masks([b for b in range(64) if not m >> b & 1], radius) for m in masks}
    rows = prints.select("id", "fingerprint", _masked(F.array(*[F.lit(_signed(m)) for m in masks])).alias("key"))
    sizes = scratch.save(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "group-sizes")
    rows = rows.join(sizes, "key")
    wider = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(m | f)) for f in finer[m]]))])
    split = rows.where(F.col("n") > group).select("id", "fingerprint", _masked(wider[F.col("key.mask")]).alias("key"))
    rows = rows.where(F.col("n") <= group).select("id", "fingerprint", "key").union(split)
    groups = rows.groupBy("key").agg(F.collect_set(F.struct("id", "fingerprint")).alias("members")).where("size(members) > 1")
    # Copies of one text with small changes agree in several pairs of pieces: compare equal groups once.
    groups = groups.select(F.array_sort("members").alias("members")).distinct()
    return groups.mapInArrow(_group_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``radius`` bits, links of links included.

    Takes (doc_id, text), other columns are ignored; returns one row per input
    row: doc_id, fingerprint (16 lowercase hexadecimal digits) and component_id,
    the smallest doc_id reachable over links, itself included. A text with fewer
    than ``words`` words is one shingle; a null text or one without words has the
    fingerprint zero, which links like any other. Rows that repeat a doc_id are
    one document with the links of all their texts. A row without a doc_id takes
    part in no component. All links are found: nothing is sampled or capped.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    sketches = scratch.save(sketch(docs, words), "sketches")
    nodes = sketches.where("doc_id is not null")

    # Equal fingerprints are one node, named by its smallest id.
    prints = scratch.save(nodes.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct")
    links = scratch.save(link_fingerprints(prints, scratch, radius), "links")
    # Fingerprints of one doc_id belong together.
    shared = nodes.groupBy("doc_id").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi")).where("lo < hi")
    shared = nodes.join(shared, "doc_id").join(prints, "fingerprint").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    found = connected_components(links.union(shared), scratch)

    prints = prints.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    rows = sketches.join(prints, "fingerprint", "left")
    return rows.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
