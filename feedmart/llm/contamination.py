"""Search for test items inside documents by size-partitioned MinHash containment.

Items fall into classes by the number of their word shingles, doubling from
class to class. For each class, documents are read through overlapping windows
that are at most four times as long as the class's items, so an item inside a
window has a fair share of its MinHash coordinates however long the document
is. A few shared coordinates make a candidate; the item's exact share of
shingles inside the whole document decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.near_duplicates import UNIVERSE, shifted_permutation
from feedmart.llm.scratch import Scratch
from feedmart.llm.words import combine, mix, shingles, text_bytes, word_hashes

COORDINATES = 64
# Coordinates that a window and test items must share. An item held at 0.8 shares 12 on average;
# it has fewer than 3 with a probability of 2e-4, a whole item with 2e-6.
SHARED = 3
# Bits of the filter that documents' coordinates pass before any row is made: 2 MB, however many items there are.
FILTER_BITS = 24
# The filter looks at these parts of a key.
FILTER_SHIFTS = (0, 20, 40)


def _class(size: int) -> int:
    return size.bit_length() - 1


def _keys(least: np.ndarray, size_class: int) -> np.ndarray:
    """64-bit keys of MinHash coordinates, apart for each coordinate and size class."""
    at = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)
    return mix(least.astype(np.uint64) + at + np.uint64(size_class << 48))


def _places(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes) % np.uint64(UNIVERSE)


def item_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of a test item given its distinct shingles."""
    return _keys(shifted_permutation(COORDINATES)[_places(hashes)].min(axis=0), _class(len(hashes)))


def window_keys(hashes: np.ndarray, classes: list[int]) -> np.ndarray:
    """Keys of all windows of a document, a row for each, given its shingles in order, for every size class of items."""
    shifted, places, step, out = shifted_permutation(COORDINATES), _places(hashes), 2 << classes[0], []
    piece = step * max(1, 4096 // step)
    least = [np.minimum.reduceat(shifted[p := places[i : i + piece]], np.arange(0, len(p), step)) for i in range(0, len(places), piece)]
    least, at = np.concatenate(least), classes[0]
    for c in classes:
        while at < c:
            least = np.minimum(least[::2], np.concatenate([least[1::2], least[-1:]])[: len(least[::2])])
            at += 1
        windows = np.minimum(least[:-1], least[1:]) if len(least) > 1 else least
        out.append(_keys(windows, c))
    return np.concatenate(out)


def _items(items: DataFrame, words: int) -> DataFrame:
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            hashes, bounds, _, _ = word_hashes(*text_bytes(pc.utf8_lower(batch.column("text"))))
            sets = shingles(hashes, bounds, words)
            held = np.diff(bounds) > 0
            ids, sets = batch.column("item_id").filter(pa.array(held)), [s for s in sets if len(s)]
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(np.minimum(np.diff(bounds)[held], words).astype(np.int32)),
                    pa.array([_class(len(s)) for s in sets], pa.int32()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([(item_keys(s) if n >= words else s).view(np.int64) for s, n in zip(sets, np.diff(bounds)[held], strict=True)], pa.list_(pa.int64())),
                ],
                names=["item_id", "run", "size_class", "item", "keys"],
            )

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return rows.mapInArrow(batches, "item_id long, run int, size_class int, item binary, keys array<long>")


def _seen_bits(keys: DataFrame, shifts: tuple[int, ...]) -> np.ndarray:
    """A bitmap of fixed size in which the bits of each ``key`` at all shifts are set."""
    mask = F.lit((1 << FILTER_BITS) - 1)
    bits = keys.select(F.explode(F.array(*(F.shiftright("key", s).bitwiseAND(mask) for s in shifts))).alias("bit"))
    bits = bits.groupBy(F.shiftright("bit", 5).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toArrow()
    seen = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    seen[bits.column("cell").to_numpy()] = bits.column("bits").to_numpy()
    return seen


def _passes(seen: np.ndarray, keys: np.ndarray, shift: int) -> np.ndarray:
    bit = (keys >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
    return (seen[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & 1 == 1


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) where at least ``share`` of an item's word shingles occur in a document.

    An item of fewer words than a shingle is found wherever its words follow each
    other. Items and texts without words, or null, match nothing.
    Rows that repeat an id count once, with their highest containment. Columns
    other than (doc_id, text) and (item_id, text) are ignored.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    every = scratch.save(_items(items, words), "items")
    found = every.where(F.col("run") == words)
    keys = scratch.save(found.select("item_id", F.explode("keys").alias("key")), "keys")
    classes = sorted(r.size_class for r in found.select("size_class").distinct().collect())
    passed = _seen_bits(keys, FILTER_SHIFTS)
    # Short items are looked up by the hash of all their words.
    brief = every.where(F.col("run") < words).select("item_id", "run", F.get("keys", F.lit(0)).alias("key"))
    lengths = sorted(r.run for r in brief.select("run").distinct().collect())
    passed_brief = _seen_bits(brief, (0,)) if lengths else None

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            hashes, bounds, _, _ = word_hashes(*text_bytes(pc.utf8_lower(batch.column("text"))))
            row, hits, sets = [], [], []
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                short = [combine(hashes[a:b], k) for k in lengths if k <= b - a]
                short = [np.unique(r[_passes(passed_brief, r, 0)]).view(np.int64) for r in short]
                if any(map(len, short)):
                    row.append(i)
                    hits.append(np.concatenate(short))
                    sets.append(None)
                if b - a < words or not classes:
                    continue
                runs = combine(hashes[a:b], words)
                near = window_keys(runs, classes)
                passes = np.ones(near.shape, bool)
                for shift in FILTER_SHIFTS:
                    passes &= _passes(passed, near, shift)
                    likely = passes.sum(axis=1) >= SHARED
                    near, passes = near[likely], passes[likely]
                near = near[passes]
                if len(near):
                    row.append(i)
                    hits.append(np.unique(near).view(np.int64))
                    sets.append(np.unique(runs).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(hits, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                names=["doc_id", "keys", "document"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    near = scratch.save(texts.mapInArrow(batches, "doc_id long, keys array<long>, document binary"), "near")
    whole = near.where("document is null").select("doc_id", F.explode("keys").alias("key")).join(brief.select("item_id", "key"), "key")
    whole = whole.select("doc_id", "item_id", F.lit(1.0).alias("containment"))
    near = near.where("document is not null")
    pairs = near.select("doc_id", F.explode("keys").alias("key")).join(keys, "key").select("doc_id", "item_id").distinct()
    pairs = pairs.join(near.select("doc_id", "document"), "doc_id").join(found.select("item_id", "item"), "item_id")

    def contained(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            part = []
            for x, y in zip(batch.column("item"), batch.column("document"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                part.append(float((y[np.searchsorted(y, x).clip(max=len(y) - 1)] == x).mean()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(part, pa.float64())], names=["doc_id", "item_id", "containment"])

    pairs = pairs.select("doc_id", "item_id", "item", "document").mapInArrow(contained, "doc_id long, item_id long, containment double")
    return pairs.where(F.col("containment") >= share).union(whole).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
