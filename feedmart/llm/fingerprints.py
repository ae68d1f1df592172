"""Document fingerprints by consistent weighted sampling.

A text is a bag of adjacent word pairs, each weighted by its count. For every
coordinate, each weighted pair gets one sample built from gamma variates that
depend on the pair alone, and the smallest sample names the coordinate. Two
texts agree in a coordinate with a probability equal to the generalised
Jaccard similarity of their bags: the sum of the smaller weights over the sum
of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.scratch import Scratch
from feedmart.llm.words import combine, mix, text_bytes, word_hashes

COORDINATES = 128
_POOL = 4096
# Rows of one ordered block, and the most blocks: their bounds are held by the driver.
BLOCK_ROWS, MOST_BLOCKS = 1024, 10_000


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pools of Gamma(2, 1) r, log of Gamma(2, 1) c, and uniform b, a row for each pool place.

    A term draws its three rows by independent parts of its hash, so 2^36
    terms have variates of their own.
    """
    rng = np.random.Generator(np.random.PCG64(11))
    shape = (_POOL, COORDINATES)
    r, c = rng.gamma(2.0, size=shape), rng.gamma(2.0, size=shape)
    return r.astype(np.float32), np.log(c).astype(np.float32), rng.random(shape, np.float32)


def fingerprint(words: np.ndarray) -> np.ndarray:
    """Fingerprint of a text given its word hashes: 16-bit values, 0 throughout for a text without words."""
    if not len(words):
        return np.zeros(COORDINATES, np.uint16)
    terms, weight = np.unique(combine(words, min(2, len(words))), return_counts=True)
    r_pool, c_pool, b_pool = _variates()
    best, name = np.full(COORDINATES, np.inf, np.float32), np.zeros(COORDINATES, np.uint64)
    at = np.arange(COORDINATES)
    for i in range(0, len(terms), 2048):
        t, w = terms[i : i + 2048], np.log(weight[i : i + 2048]).astype(np.float32)
        r = r_pool[t & np.uint64(4095)]
        b = b_pool[(t >> np.uint64(12)) & np.uint64(4095)]
        step = np.zeros_like(r)
        heavy = np.flatnonzero(w)
        step[heavy] = np.floor(w[heavy, None] / r[heavy] + b[heavy])
        sample = c_pool[(t >> np.uint64(24)) & np.uint64(4095)] - r * (step - b + 1)
        first = sample.argmin(axis=0)
        better = sample[first, at] < best
        best = np.where(better, sample[first, at], best)
        chosen = mix(t[first] + step[first, at].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        name = np.where(better, chosen, name)
    return (name % np.uint64(65535) + np.uint64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated generalised Jaccard similarity of two fingerprinted texts."""
    return float((a == b).mean())


def _of_texts(texts: list[str]) -> list[np.ndarray]:
    data, bounds = text_bytes(pa.array(texts, pa.large_string()))
    words, first, _, _ = word_hashes(data, bounds)
    return [fingerprint(words[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _spliced(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many leading characters of ``other``."""
    n = len(text) // 3
    return text[: len(text) - n] + other[:n]


def _neighbour_rows(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in block order, each block ended by the row that follows it; one result for each row of a block.

    Holds one Arrow batch and the last row before it, however large the partition.
    """
    held = None  # (block, doc_id, text, fingerprint) still without its successor
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    for batch in it:
        if not batch.num_rows:
            continue
        rows = [(k, i, t or "", a) for k, i, t, a in zip(*(batch.column(c).to_pylist() for c in ("block", "doc_id", "text", "ahead")), strict=True)]
        pairs = []
        for (block, doc_id, text, ahead), print_ in zip(rows, _of_texts([r[2] for r in rows]), strict=True):
            row = (block, doc_id, text, print_)
            if held and held[0] == block:
                pairs.append((held, row))
            held = None if ahead else row
        edited = [_spliced(a[2], b[2]) for a, b in pairs]
        prints = _of_texts(edited)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([a[1] for a, _ in pairs], pa.int64()),
                pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([a[3].tobytes().hex() for a, _ in pairs], pa.string()),
                pa.array([p.tobytes().hex() for p in prints], pa.string()),
                pa.array([likeness(a[3], p) for (a, _), p in zip(pairs, prints, strict=True)], pa.float64()),
                pa.array([likeness(a[3], b[3]) for a, b in pairs], pa.float64()),
            ],
            names=names,
        )


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every text, as hexadecimal text of 16-bit coordinates; null reads as empty."""
    Scratch(docs.sparkSession, "fingerprints")

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            prints = [p.tobytes().hex() for p in _of_texts([t or "" for t in batch.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(batches, "doc_id long, fingerprint string")


def neighbour_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the text spliced with its successor, and compare both with the original.

    The successor is the next row by falling doc_id (rows that repeat an id in
    order of their text, rows without one last); the last row's successor is
    the first. The spliced text ends in the successor's first characters
    instead of its own last third. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next for every row.
    Texts cross the network once: the order is cut into blocks by doc_id, and
    each block also gets the row that follows it.
    """
    spark = docs.sparkSession
    Scratch(spark, "fingerprints")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ids = docs.select(key.alias("key"))
    blocks = min(MOST_BLOCKS, -(-ids.count() // BLOCK_ROWS)) or 1
    bounds = ids.approxQuantile("key", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    bounds = np.unique(np.array(bounds, np.float64))

    @F.pandas_udf("int")
    def block_of(key: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, key.to_numpy(np.float64), "right"))

    # Each block's first key, and the block before it, which needs that row too; at most one row for each bound.
    heads = sorted((r.block, r.head) for r in ids.withColumn("block", block_of("key")).groupBy("block").agg(F.max("key").alias("head")).collect())
    heads = [(block, head, heads[i - 1][0]) for i, (block, head) in enumerate(heads)]
    heads = F.broadcast(spark.createDataFrame(heads, "block int, head long, before int"))
    rows = docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("block", block_of("key")).join(heads, "block")
    own = F.struct("block", F.lit(False).alias("ahead"))
    also = F.struct(F.col("before").alias("block"), F.lit(True).alias("ahead"))
    to = F.when(F.col("key") == F.col("head"), F.array(own, also)).otherwise(F.array(own))
    rows = rows.withColumn("to", F.explode(to)).select("to.block", "to.ahead", "key", "doc_id", "text")
    rows = rows.repartition("block").sortWithinPartitions("block", "ahead", F.desc("key"), "text")
    return rows.select("block", "doc_id", "text", "ahead").mapInArrow(
        _neighbour_rows,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
