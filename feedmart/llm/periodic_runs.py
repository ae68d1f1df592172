"""Passages that repeat a phrase over and over, found by string synchronising sets.

A run is a stretch of words with a smallest period q that spans at least four
periods and cannot be extended. At every dyadic scale s a hash selects a sparse
set of places: a place is chosen by the words of the 2s-word context after it
alone, so equal contexts are chosen alike, and every stretch of s places holds
a chosen one unless its words have a period of at most s/4. Within a run with
a period from s to 2s - 1, the contexts of chosen places therefore recur at
exactly that distance, and the next equal context of a place proposes its
period. Places in regions with small periods take no part in the choice; those
periods come from the smaller scales, and the smallest from comparing the words
directly. The work for n words is of order n log^2 n, whatever repeats in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.llm.scratch import Scratch
from feedmart.llm.words import hash_spans, mix, text_bytes, word_spans

PERIODS = 4
# Periods below this power of two are found by comparing words directly.
DIRECT = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NONE = ~np.uint64(0)
_BYTES = mix(np.arange(2000, 2256, dtype=np.uint64))


def _direct(words: np.ndarray, period: int) -> np.ndarray:
    """Runs (start, end, period) of one small period."""
    same = np.zeros(max(0, len(words) - period) + 2, bool)
    same[1:-1] = words[period:] == words[:-period]
    a, b = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
    long = b - a >= (PERIODS - 1) * period
    return np.stack([a[long], b[long] + period, np.full(long.sum(), period)], axis=1)


def synchronising_set(block: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Chosen places, given the hash of every window of ``scale`` words and whether its period is small.

    A place is chosen if the smallest hash among the windows that start in the
    next ``scale`` places, both ends included, is that of the first or last.
    """
    rank = np.where(periodic, _NONE, block)
    least, width = rank, 1
    while width <= scale:
        step = min(width, scale + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return np.flatnonzero((least != _NONE) & ((rank[:-scale] == least) | (rank[scale:] == least)))


def _extend(words: np.ndarray, a: int, b: int, period: int, step: int) -> tuple[int, int, int]:
    """The whole stretch around words a to b that keeps their period."""
    while a > 0:
        k = min(a, step)
        differ = np.flatnonzero(words[a - k : a] != words[a - k + period : a + period])
        if len(differ):
            a += int(differ[-1]) + 1 - k
            break
        a -= k
    while b < len(words):
        k = min(len(words) - b, step)
        differ = np.flatnonzero(words[b : b + k] != words[b - period : b - period + k])
        if len(differ):
            b += int(differ[0])
            break
        b += k
    return a, b, period


def _at_scale(words: np.ndarray, block: np.ndarray, context: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) with periods from ``scale`` to twice as many words less one."""
    small = known[(known[:, 2] <= scale // PERIODS) & (known[:, 1] - known[:, 0] >= scale) & (known[:, 0] < len(block))]
    step = np.zeros(len(block) + 1, np.int64)
    np.add.at(step, small[:, 0], 1)
    np.add.at(step, np.minimum(small[:, 1] - scale + 1, len(block)), -1)
    places = synchronising_set(block, scale, np.cumsum(step[:-1]) > 0)

    places = places[np.argsort(context[places], kind="stable")]
    gap = places[1:] - places[:-1]
    hit = (context[places[1:]] == context[places[:-1]]) & (gap >= scale) & (gap < 2 * scale)
    start, period = places[:-1][hit], gap[hit]
    order = np.lexsort([start, period])
    start, period = start[order], period[order]
    # Proposals of one period whose stretches overlap by a period belong to the same run.
    new = np.ones(len(start) + 1, bool)
    new[1:-1] = (period[1:] != period[:-1]) | (start[1:] - start[:-1] > 2 * scale)
    first = np.flatnonzero(new)
    runs = [
        _extend(words, int(start[i]), int(start[j - 1] + period[i] + 2 * scale), int(period[i]), scale)
        for i, j in zip(first[:-1], first[1:], strict=True)
    ]
    runs = np.array(runs, np.int64).reshape(-1, 3)
    return runs[runs[:, 1] - runs[:, 0] >= PERIODS * runs[:, 2]]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, given the word hashes of texts end to end and their numbers of words."""
    # Longest text first, so that each scale works on a prefix; a symbol of its own ends each text.
    order = np.argsort(-sizes, kind="stable")
    size, begin = sizes[order], np.cumsum(sizes) - sizes
    ends = np.cumsum(size + 1)
    line = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    inside = np.ones(len(line), bool)
    inside[ends - 1] = False
    line[ends - 1] = mix(np.arange(len(ends), dtype=np.uint64) + np.uint64(1 << 40))
    line[inside] = words[np.repeat(begin[order] - np.cumsum(size) + size, size) + np.arange(len(words))]

    runs = np.concatenate([_direct(line, q) for q in range(1, DIRECT)])
    scale, block = 1, line
    while count := int((size >= PERIODS * scale).sum()):
        part = line[: ends[count - 1]]
        block = block[: len(part) - scale + 1]
        context = mix(block[:-scale] * _FACTOR + block[scale:])
        if scale >= DIRECT:
            runs = np.concatenate([runs, _at_scale(part, block, context, scale, runs)])
        scale, block = 2 * scale, context

    # A stretch also keeps the multiples of its smallest period.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    text = np.searchsorted(ends, runs[:, 0], "right")
    start = runs[:, 0] - ends[text] + size[text] + 1
    return np.stack([order[text], start, runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)


def _joined(data: np.ndarray, first: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Per text, its kept words joined by one space."""
    kept = np.flatnonzero(keep)
    bounds = np.searchsorted(kept, first)
    # The byte after a word that is not the last one kept is white space; it becomes the joining space.
    last = np.zeros(len(kept), bool)
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    a, b = starts[kept], ends[kept] + ~last
    step = np.zeros(len(data) + 1, np.int8)
    step[a] += 1
    np.subtract.at(step, b, 1)
    spaced = data.copy()
    spaced[ends[kept[~last]]] = 0x20
    size = np.r_[0, np.cumsum(b - a)]
    text = spaced[np.cumsum(step[:-1], dtype=np.int8) > 0].tobytes()
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(size[bounds].astype(np.int64)), pa.py_buffer(text))


def periodic_runs(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """Find every run of a repeated phrase in each text, and the text with each run cut to its first period.

    Takes (doc_id, text), other columns are ignored; words are runs of
    characters outside space and 0x09-0x0D and are compared exactly. Returns
    for each row doc_id, n_words, runs (an array of start, length and period in
    words, ordered by start, then period; starts count from 0) and collapsed,
    the words that no run holds after its first period, joined by one space.
    Only runs of at least ``min_words`` words and four periods count. A null or
    empty text has no words, no runs and an empty collapsed text. Repeated rows
    stay repeated. One text is held by one task; texts are never cut.
    """

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            data, at = text_bytes(batch.column("text"))
            first, starts, ends = word_spans(data, at)
            sizes = np.diff(first)
            runs = find_runs(hash_spans(data, starts, ends, _BYTES), sizes)
            runs = runs[runs[:, 2] >= min_words]
            text, start, length, period = runs[np.lexsort([runs[:, 3], runs[:, 1], runs[:, 0]])].T
            step = np.zeros(len(starts) + 1, np.int64)
            np.add.at(step, first[text] + start + period, 1)
            np.add.at(step, first[text] + start + length, -1)
            fields = [pa.array(v) for v in (start, length, period)]
            found = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
            offsets = pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32())
            collapsed = _joined(data, first, starts, ends, np.cumsum(step[:-1]) == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.ListArray.from_arrays(offsets, found), collapsed.cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    Scratch(docs.sparkSession, "periodic-runs")
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(batches, schema)
