"""Near-duplicate documents by circulant MinHash, confirmed by exact Jaccard similarity.

A document is the set of its distinct word shingles. Two fixed permutations
of a large universe give every signature coordinate: the first scatters the
shingles, the second is read circularly shifted by one more place for each
coordinate. Coordinates are grouped into bands; documents that share a band
are candidates, and a candidate pair counts only if its full sets are similar
enough.

No group of copies is expanded into all its pairs:

* documents with equal sets are one node from the start;
* in every band, each document is first compared with the band's leader;
* only documents that this leaves outside the band's main component are
  compared with the whole band, in cells of bounded size that return at most
  one link for each document and component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.components import connected_components
from feedmart.llm.scratch import Scratch
from feedmart.llm.words import mix, shingles, text_bytes, word_hashes

UNIVERSE = 1 << 21
BANDS, ROWS = 28, 6
# Words of shingle hashes that one side of a comparison cell holds at most, on average.
CELL = 500_000


@lru_cache(maxsize=2)
def shifted_permutation(coordinates: int) -> np.ndarray:
    """Row x: the second permutation at places x, x+1, ... (mod the universe), one for each coordinate."""
    order = np.random.Generator(np.random.PCG64(7)).permutation(UNIVERSE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: coordinates - 1]]), coordinates)


def signature(hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signature of a non-empty set of 64-bit hashes."""
    places = mix(hashes) % np.uint64(UNIVERSE)
    shifted, out = shifted_permutation(coordinates), np.full(coordinates, UNIVERSE, np.uint32)
    for i in range(0, len(places), 2048):
        np.minimum(out, shifted[places[i : i + 2048]].min(axis=0), out=out)
    return out


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, bounds, _, _ = word_hashes(*text_bytes(texts))
    return shingles(hashes, bounds, words)


def sketch(docs: DataFrame, words: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, key1, key2, bands): the set's size, a 128-bit key of it, and its band keys."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, bands + 1, dtype=np.uint64)
        for batch in it:
            sets = _sets(batch.column("text"), words)
            keys = np.zeros((len(sets), bands), np.uint64)
            for i, s in enumerate(sets):
                if len(s):
                    key = salt
                    for column in signature(s, bands * rows).reshape(rows, bands):
                        key = mix(key + column)
                    keys[i] = key
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(~s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, keys.size + 1, bands), pa.int32()), pa.array(keys.ravel().view(np.int64))
                    ),
                ],
                names=["doc_id", "n_shingles", "key1", "key2", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"
    )


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles): the sorted distinct shingle hashes of each text as 8-byte integers."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            sets = [s.tobytes() for s in _sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(batches, "id long, shingles binary")


def _alike(common, size_a, size_b, percent: int):
    """Whether sets with so many common members have at least this Jaccard similarity, in whole numbers."""
    return 100 * common >= percent * (size_a + size_b - common)


def _linked_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) whose sets, in columns shingles_a and shingles_b, are similar enough."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                keep.append(_alike(int((both[1:] == both[:-1]).sum()), len(x), len(y), percent))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(batches, "a long, b long")


def _cell_links(key, table: pa.Table, percent: int) -> pa.Table:
    """Links between the cell's probes and members, one for each probe and component of members."""
    probe = table.column("probe").to_numpy(zero_copy_only=False)
    ids, parts = table.column("id").to_numpy(), table.column("component").to_numpy()
    sets = [np.frombuffer(v.as_buffer(), np.uint64) for c in table.column("shingles").chunks for v in c]
    size = np.array([len(s) for s in sets], np.int64)
    rows, columns = np.repeat(np.arange(len(sets)), size), np.unique(np.concatenate(sets), return_inverse=True)[1]
    p, m = np.flatnonzero(probe), np.flatnonzero(~probe)
    place = np.empty(len(sets), np.int64)
    place[p], place[m] = np.arange(len(p)), np.arange(len(m))
    # Only shingles that occur on both sides can be common.
    both = np.zeros(columns.max(initial=0) + 1, np.int64)
    np.bitwise_or.at(both, columns, np.where(probe[rows], 1, 2))
    number = np.cumsum(both == 3) - 1
    use = both[columns] == 3
    rows, columns = rows[use], number[columns[use]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common, width = np.zeros((len(p), len(m)), np.float32), 2048
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, (at, at + width))
        r, c = rows[a:b], columns[a:b] - at
        left, right = np.zeros((len(p), width), np.float32), np.zeros((len(m), width), np.float32)
        left[place[r[probe[r]]], c[probe[r]]] = 1
        right[place[r[~probe[r]]], c[~probe[r]]] = 1
        common += left @ right.T
    hit = _alike(common.astype(np.int64), size[p][:, None], size[m][None, :], percent) & (parts[p][:, None] != parts[m][None, :])
    i, j = np.nonzero(hit)
    _, first = np.unique(np.stack([i, parts[m][j]]), axis=1, return_index=True)
    return pa.table({"a": ids[p][i[first]], "b": ids[m][j[first]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Takes (doc_id, text), other columns are ignored; returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (doc_id = component_id). A text without
    words, or null, has no shingles and no links. Rows that repeat a doc_id are
    one node with the links of all their texts. A row without a doc_id has no
    component and is kept. With the default bands, a pair at a similarity of
    0.85 is missed with a probability of about 2e-6, one at 0.8 with 2e-4.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sketches = scratch.save(sketch(docs, words), "sketches")
    nodes = sketches.where("n_shingles > 0 and doc_id is not null")

    # Equal sets are one node, named by its smallest id.
    same = nodes.groupBy("key1", "key2").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.max("n_shingles").alias("n"), F.count("*").alias("copies")
    )
    same = scratch.save(same, "distinct")
    copies = nodes.join(same.where("copies > 1").select("key1", "key2", "id"), ["key1", "key2"]).select(
        F.col("doc_id").alias("a"), F.col("id").alias("b")
    )

    rows = same.select("id", "n", F.explode("bands").alias("band"))
    bands = rows.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("size"), F.expr("sum(cast(xxhash64(id) as decimal(38, 0)))").alias("who"))
    bands = bands.where("size > 1")
    # Bands with the same documents need one comparison only.
    bands = bands.groupBy("who", "size", "leader").agg(F.min("band").alias("band"))
    members = scratch.save(rows.join(bands.select("band", "leader", "size"), "band"), "members")

    # The condition holds for all; it lets Spark sift the texts by these ids before it moves them.
    wanted = scratch.save(members.groupBy(F.col("id").alias("doc_id")).agg(F.count("*").alias("bands")), "wanted").where("bands > 0")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted.select("doc_id"), "doc_id", "left_semi")
    sets = scratch.save(_full_sets(texts, words).dropDuplicates(["id"]), "sets")

    def with_sets(pairs: DataFrame) -> DataFrame:
        for c in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(c), F.col("shingles").alias(f"shingles_{c}")), c)
        return pairs

    pairs = members.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = scratch.save(_linked_pairs(with_sets(pairs), percent), "links")
    found = connected_components(links, scratch, "first")

    # What the leaders left apart: bands whose other members are not all in one component.
    part = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    part = scratch.save(part, "parts")
    scratch.drop("members", "wanted")
    split = part.where("id <> leader").groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    part = part.join(split.select("band"), "band")
    weight = part.groupBy("band", "component").agg(F.count("*").alias("k"), F.sum("n").alias("n"))
    plan = weight.groupBy("band").agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.sum("n").alias("all"), F.max(F.struct("k", "component", "n")).alias("top"))
    plan = plan.select("band", "main", F.ceil(F.col("all") / CELL).alias("m"), F.ceil((F.col("all") - F.col("top.n")) / CELL).alias("p"))
    part = part.join(plan, "band")

    def cell(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))

    as_member = part.select("band", every("p").alias("x"), cell("m").alias("y"), F.lit(False).alias("probe"), "id", "component")
    as_probe = part.where("component <> main").select("band", cell("p").alias("x"), every("m").alias("y"), F.lit(True).alias("probe"), "id", "component")
    cells = as_member.union(as_probe).join(sets, "id").groupBy("band", "x", "y")
    more = cells.applyInArrow(lambda key, table: _cell_links(key, table, percent), "a long, b long")

    links = links.union(more).union(copies)
    found = connected_components(links, scratch, "last").withColumnRenamed("id", "doc_id")
    scratch.drop("distinct", "sets", "links", "parts")
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
