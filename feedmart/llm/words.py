"""Words and word shingles of Arrow text columns as 64-bit hashes.

Texts are read as UTF-8 bytes. A word is a run of bytes outside space and
0x09-0x0D, compared with A-Z lower-cased. Everything works on whole column
buffers with numpy, so no Python object is made per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Apart from letters and digits: every other byte below 0x80.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=None)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte (one for both cases of A-Z), and powers of the base and of its inverse."""
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    powers = [np.empty(_BLOCK, np.uint64) for _ in range(2)]
    for out, base in zip(powers, (_BASE, pow(_BASE, -1, 1 << 64)), strict=True):
        out[0], filled = 1, 1
        while filled < _BLOCK:
            out[filled : 2 * filled] = out[:filled] * np.uint64(pow(base, filled, 1 << 64))
            filled *= 2
    return value, powers[0], powers[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end and where each text starts (plus the end); null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if at[0] == at[-1]:
        return np.empty(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, texts: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, ...]:
    """The first word of each text (plus the end), and where each word starts and ends.

    ``apart`` tells of each byte value whether it stands between words.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    inside = ~apart[data]
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    return np.searchsorted(starts, texts), starts, ends


def word_hashes(data: np.ndarray, texts: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, ...]:
    """Hash of every word, followed by what :func:`word_spans` tells of the words."""
    first, starts, ends = word_spans(data, texts, apart)
    return hash_spans(data, starts, ends), first, starts, ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, value: np.ndarray | None = None) -> np.ndarray:
    """Hash of ``data[start:end]`` for spans in order; ``value`` holds a random number for each byte value.

    By default spans that differ only in the case of A-Z have equal hashes.
    """
    folded, power, inverse = _tables()
    value = folded if value is None else value
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _BLOCK, "right")))
        if ends[i] - at > _BLOCK:  # one span longer than a block: chain the hashes of its blocks
            cuts = np.arange(at, ends[i], _BLOCK)
            parts = [hash_spans(data, np.array([c]), np.array([min(c + _BLOCK, ends[i])]), value)[0] for c in cuts]
            out[i] = combine(np.array(parts, np.uint64), len(parts))[0]
        else:
            sums = np.zeros(ends[j - 1] - at + 1, np.uint64)
            np.cumsum(value[data[at : ends[j - 1]]] * power[: len(sums) - 1], out=sums[1:])
            out[i:j] = (sums[ends[i:j] - at] - sums[starts[i:j] - at]) * inverse[starts[i:j] - at]
        i = j
    return mix(out)


def combine(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words, order included."""
    n = max(0, len(words) - k + 1)
    out = np.full(n, k, np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + words[j : j + n]
    return mix(out)


def shingles(words: np.ndarray, texts: np.ndarray, k: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``k``-word shingles; a shorter text is one shingle."""
    runs, out = combine(words, k), []
    for a, b in zip(texts[:-1], texts[1:], strict=True):
        if b - a >= k:
            out.append(np.unique(runs[a : b - k + 1]))
        else:
            out.append(combine(words[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return out
