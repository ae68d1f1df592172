"""Token counts by byte-pair merging, without producing token ids.

A word starts as a linked list of its bytes. A heap holds the ranks of its
adjacent pairs; the lowest one is merged again and again, and the count is the
number of first symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.scratch import Scratch

# How byte-level vocabularies of this family split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct words whose counts a worker remembers.
REMEMBERED = 500_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class WordSizes(dict):
    """Number of tokens of each word, computed when first asked for."""

    def __init__(self, merges: list[tuple[str, str]]):
        super().__init__()
        names: dict[str, int] = {s: i for i, s in enumerate(byte_symbols())}
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            whole = names.setdefault(left + right, len(names))
            self.rules.setdefault((names[left], names[right]), (rank, whole))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        size = self[word] = self.count(word.encode())
        return size

    def count(self, word: bytes) -> int:
        symbol, n = list(word), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        rules, merges = self.rules, 0
        heap = [(rule[0], i, rule[1], i + 1) for i in range(n - 1) if (rule := rules.get((symbol[i], symbol[i + 1])))]
        heapq.heapify(heap)
        while heap:
            rank, i, whole, j = heapq.heappop(heap)
            # A pair that an earlier merge has changed is out of date.
            if symbol[i] < 0 or after[i] != j or j >= n or rules.get((symbol[i], symbol[j])) != (rank, whole):
                continue
            symbol[i], symbol[j], merges = whole, -1, merges + 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if rule := rules.get((whole, symbol[k])):
                    heapq.heappush(heap, (rule[0], i, rule[1], k))
            h = before[i]
            if h >= 0 and (rule := rules.get((symbol[h], whole))):
                heapq.heappush(heap, (rule[0], h, rule[1], i))
        return n - merges


class TokenCounter:
    """Counts a text's tokens for a byte-level vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            rules = json.load(file)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in rules["model"]["merges"]]
        self.sizes, self.words = WordSizes(merges), regex.compile(WORD_PATTERN)
        special = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __call__(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.sizes.__getitem__, self.words.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; null and empty texts have no tokens.

    ``vocabulary`` is the file on every machine, by default byte_bpe_50k.json
    in the folder that TOKENIZER_DIR names there. A special token's own text
    counts as one token; none is added. No rows are moved between machines.
    """
    Scratch(docs.sparkSession, "token-counts")

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in it:
            sizes = pa.array([count(t) if t else 0 for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), sizes], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(batches, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
