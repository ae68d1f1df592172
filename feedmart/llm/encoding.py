"""Byte-pair encoding and decoding of documents through a table of distinct words.

Documents are split into words once. A run of documents becomes a list of its
distinct words and, for each document, the places of its words in that list.
The words of all lists are dealt to tasks by their text, so that every distinct
word of the whole collection is encoded once; its ids go back to the lists by
place, and from there into the documents. Decoding joins ids with the table of
pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.scratch import Scratch
from feedmart.llm.token_counts import WORD_PATTERN, byte_symbols
from feedmart.llm.words import text_bytes

# Distinct words of one list: bounds the memory of a task that reads or joins it.
LIST_WORDS = 400_000
# Words at which a row of documents, or of encoded words, is closed.
ROW_WORDS = 400_000
# Groups by which words are dealt to tasks, and the most encoded words that a task remembers.
GROUPS, KNOWN_WORDS = 2048, 2_000_000

_LIST = [("list", pa.int64())]
_NUMBERS = [(name, pa.binary()) for name in ("at", "sizes", "data")]
SPLIT = pa.schema([*_LIST, ("doc_id", pa.list_(pa.int64())), ("word_group", pa.int32()), *_NUMBERS, ("words", pa.string())])
WORD_IDS = pa.schema([*_LIST, *_NUMBERS])


def _planes(values) -> bytes:
    """All lowest bytes of the values, then all second ones, and so on: small numbers then compress well."""
    return np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _values(planes: pa.Scalar | bytes) -> np.ndarray:
    data = planes if isinstance(planes, bytes) else planes.as_buffer()
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _packed(values) -> bytes:
    """Compressed planes: for rows that hold many values, this beats the compression of shuffled data."""
    return zstandard.compress(_planes(values))


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return _values(zstandard.decompress(data.as_buffer()))


def _pick(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these starts and sizes, one after the other."""
    ends = np.cumsum(size)
    return flat[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str | None) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(vocabulary: str | None = None) -> pa.Array:
    """The bytes of every id, in order: the table that decoding joins with."""
    tokenizer = _tokenizer(vocabulary)
    byte = {s: b for b, s in enumerate(byte_symbols())}
    special = set(tokenizer.get_added_tokens_decoder())
    found = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]
    return pa.array([t.encode() if i in special else bytes(byte[c] for c in t) for i, t in enumerate(found)], pa.binary())


def _split(vocabulary: str | None):
    """Rows of two kinds: documents as places in a list, and the list's distinct words, dealt into GROUPS by their text."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = [t.content for t in _tokenizer(vocabulary).get_added_tokens_decoder().values()]
        special = sorted(special, key=len, reverse=True)
        apart = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None
        words, number = regex.compile(WORD_PATTERN), TaskContext.get().partitionId() << 32
        places: dict[str, int] = {}

        for batch in it:
            ids, found, held = batch.column("doc_id").to_pylist(), [], 0
            for i, text in enumerate(batch.column("text").to_pylist()):
                parts = apart.split(text or "") if apart else [text or ""]
                order = [w for k, part in enumerate(parts) for w in ([part] if k % 2 else words.findall(part))]
                found.append(np.fromiter((places.setdefault(w, len(places)) for w in order), np.uint32, len(order)))
                held += len(order)
                if held >= ROW_WORDS or i + 1 == len(ids):
                    sizes = np.array([len(f) for f in found])
                    yield _rows([{"list": number, "doc_id": ids[i + 1 - len(found) : i + 1], "sizes": _packed(sizes), "data": _packed(np.concatenate(found))}])
                    found, held = [], 0
            if len(places) >= LIST_WORDS:
                yield _rows(_list_rows(number, places))
                places.clear()
                number += 1
        if places:
            yield _rows(_list_rows(number, places))

    return batches


def _list_rows(number: int, places: dict[str, int]) -> list[dict]:
    words = list(places)
    group = np.fromiter((crc32(w.encode()) % GROUPS for w in words), np.int64, len(words))
    order = np.argsort(group, kind="stable")
    rows = []
    for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        own = [words[i] for i in at.tolist()]
        # Places rise within a row, so their steps are small numbers.
        rows.append({"list": number, "word_group": int(group[at[0]]), "at": _planes(np.diff(at, prepend=0)), "sizes": _planes([len(w) for w in own]), "words": "".join(own)})
    return rows


def _rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=SPLIT)


def _encode_words(vocabulary: str | None):
    """The ids of each distinct word, gathered into rows that hold many words of one list."""

    def gathered(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        lists, places, sizes, ids = (np.concatenate([f[i] for f in found]) for i in range(4))
        start, order = np.cumsum(sizes) - sizes, np.lexsort((places, lists))
        rows = []
        for o in np.split(order, np.flatnonzero(np.diff(lists[order])) + 1):
            rows.append({"list": int(lists[o[0]]), "at": _packed(np.diff(places[o], prepend=0)), "sizes": _packed(sizes[o]), "data": _packed(_pick(ids, start[o], sizes[o]))})
        return pa.RecordBatch.from_pylist(rows, schema=WORD_IDS)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, found, held = _tokenizer(vocabulary), [], 0
        known: dict[str, int] = {}
        size, flat = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        for batch in it:
            words, lists, places = [], [], []
            for number, at, sizes, text in zip(*(batch.column(c) for c in ("list", "at", "sizes", "words")), strict=True):
                ends, text = np.cumsum(_values(sizes)).tolist(), text.as_py()
                words += [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                places.append(np.cumsum(_values(at), dtype=np.int64))
                lists.append(np.full(len(ends), number.as_py()))
            if not words:
                continue
            if len(known) >= KNOWN_WORDS:
                known, size, flat = {}, size[:0], flat[:0]
            before = len(known)
            word = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
            new = [*islice(reversed(known), len(known) - before)][::-1]
            ids = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            size, flat = np.concatenate([size, [len(i) for i in ids]]).astype(np.int64), np.concatenate([flat, *ids])
            found.append((np.concatenate(lists), np.concatenate(places), size[word], _pick(flat, (np.cumsum(size) - size)[word], size[word])))
            held += len(word)
            if held >= ROW_WORDS:
                yield gathered(found)
                found, held = [], 0
        if found:
            yield gathered(found)

    return batches


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids) for every row: ids as little-endian unsigned 32-bit integers.

    Gives what the tokenizers library gives for each whole text without added
    special tokens; a special token's own text becomes its id. Null reads as
    empty. ``vocabulary`` is the file on every machine, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names there.
    """
    scratch = Scratch(docs.sparkSession, "encoding")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    split = "list long, doc_id array<long>, word_group int, at binary, sizes binary, data binary, words string"
    split = rows.mapInArrow(_split(vocabulary), split).withColumn("kind", F.when(F.col("word_group").isNull(), "places").otherwise("words"))
    split = scratch.save(split, "split", by="kind")

    words = split.where("kind = 'words'").select("word_group", "list", "at", "sizes", "words").repartition("word_group")
    words = scratch.save(words.mapInArrow(_encode_words(vocabulary), "list long, at binary, sizes binary, data binary"), "word-ids")
    # The words themselves go before the documents' places are moved, so that both never take disk at once.
    scratch.drop("split/kind=words")
    both = split.where("kind = 'places'").select("list", "doc_id", "sizes", "data").unionByName(words, allowMissingColumns=True)
    both = both.repartition("list").sortWithinPartitions("list", F.col("at").isNull())
    return both.select("list", "doc_id", "at", "sizes", "data").mapInArrow(_join, "doc_id long, n_tokens long, ids binary")


def _join(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each list's words come first, then its documents."""
    number, parts, ready = None, [], None
    for batch in it:
        for own, ids, *packed in zip(*(batch.column(c) for c in ("list", "doc_id", "at", "sizes", "data")), strict=True):
            if own.as_py() != number:
                number, parts, ready = own.as_py(), [], None
            at, sizes, data = (_unpacked(p) if p.is_valid else None for p in packed)
            if at is not None:
                parts.append((np.cumsum(at, dtype=np.int64), sizes, data))
                continue
            if ready is None:
                ready, parts = _by_place(parts), []
            flat, start, size = ready
            found = [_pick(flat, start[p], size[p]) for p in np.split(data, np.cumsum(sizes[:-1], dtype=np.int64))]
            yield pa.RecordBatch.from_arrays(
                [ids.values, pa.array([len(f) for f in found], pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())], names=["doc_id", "n_tokens", "ids"]
            )


def _by_place(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a list, and for each place where its word's ids start and how many they are."""
    at, sizes, flat = (np.concatenate([p[i] for p in parts] or [np.zeros(0, np.uint32)]) for i in range(3))
    start, size = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    size[at] = sizes
    start[at] = np.cumsum(sizes, dtype=np.int64) - sizes
    return flat, start, size


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The columns of ``encoded`` with ``ids`` replaced by ``text``; bytes that form no character become U+FFFD."""
    fields = [f for f in encoded.schema if f.name not in ("ids", "text")]

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(vocabulary)
        for batch in it:
            texts = []
            for ids in batch.column("ids"):
                data, _ = text_bytes(table.take(pa.array(np.frombuffer(ids.as_buffer(), np.uint32))))
                texts.append(data.tobytes().decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), pa.array(texts, pa.string())], names=[*(f.name for f in fields), "text"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return encoded.select(*(f.name for f in fields), "ids").mapInArrow(batches, f"{names}, text string")
