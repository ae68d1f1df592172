"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

One weight per word feature serves all grades; ordered thresholds cut the
score into grades: P(grade <= k) = sigmoid(threshold_k - weights . words).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.scratch import Scratch
from feedmart.llm.words import PUNCTUATION, hash_spans, mix, text_bytes, word_hashes

FEATURES = 1 << 20
# Bytes of a word's beginning that are features of their own, for inflected forms.
STEMS = (5, 6)
# A feature counts if at least this many training texts have it, and if their
# mean grade lies this many standard errors from that of all texts.
LEAST_TEXTS, LEAST_EVIDENCE = 4, 5.0
# The model is fitted on this many labelled rows at most, chosen by a hash of doc_id.
TRAINING_ROWS = 12_000


def _features(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the feature places of its distinct words and of their beginnings, without case and punctuation."""
    data, bounds = text_bytes(texts)
    words, first, starts, ends = word_hashes(data, bounds, PUNCTUATION)
    kinds = [words, *(mix(hash_spans(data, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in STEMS)]
    places = np.stack(kinds, axis=1) % np.uint64(FEATURES)
    return [np.unique(places[a:b].astype(np.int32)) for a, b in zip(first[:-1], first[1:], strict=True)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: one weight for each feature and rising thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold k."""
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def fit(features: list[np.ndarray], grades: np.ndarray, rounds: int = 150, sparsity: float = 1e-4) -> SeverityModel:
    """Fit by proximal gradient steps on the features that tell grades apart; ``sparsity`` pulls weights to zero."""
    grades = np.asarray(grades, np.int64)
    texts, excess = np.zeros(FEATURES, np.int64), np.zeros(FEATURES)
    # Text by text, as the features of all texts side by side would take much more memory.
    for places, over in zip(features, grades - (grades.mean() if len(grades) else 0), strict=True):
        texts[places] += 1
        excess[places] += over
    spread = np.sqrt(np.maximum(texts * (1 - texts / max(1, len(grades))), 1e-9)) * max(grades.std() if len(grades) else 0, 1e-9)
    told = (texts >= LEAST_TEXTS) & (np.abs(excess) >= LEAST_EVIDENCE * spread)
    features = [f[told[f]] for f in features]
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    used, flat = np.unique(np.concatenate([*features, np.empty(0, np.int32)]), return_inverse=True)
    levels = int(grades.max(initial=0)) + 1
    share = np.array([(grades <= k).mean() if len(grades) else 0.5 for k in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    cuts, w = np.log(share / (1 - share)) + 1e-3 * np.arange(levels - 1), np.zeros(len(used))
    seen_w, seen_c = np.full(len(used), 1e-8), np.full(levels - 1, 1e-8)
    for _ in range(rounds if levels > 1 and len(used) else 0):
        score = np.bincount(row, w[flat], len(features))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        hi, lo = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        # d(-log P(grade)) / d(score), and the same for each threshold.
        slope = (1 - hi - lo) / len(grades)
        inside = np.maximum(hi - lo, 1e-9)
        push = np.zeros(levels - 1)
        for k in range(levels - 1):
            push[k] = (-(hi * (1 - hi) / inside)[grades == k].sum() + (lo * (1 - lo) / inside)[grades == k + 1].sum()) / len(grades)
        grad = np.bincount(flat, slope[row], len(used))
        seen_w += grad**2
        seen_c += push**2
        rate = 0.3 / np.sqrt(seen_w)
        w = w - rate * grad
        w = np.sign(w) * np.maximum(np.abs(w) - rate * sparsity, 0)
        cuts = np.maximum.accumulate(cuts - 0.1 / np.sqrt(seen_c) * push)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = w
    return SeverityModel(weights, cuts)


def train(docs: DataFrame, grades: DataFrame, most: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on documents joined with (doc_id, grade), grades 0, 1, ...; at most ``most`` graded rows are used."""
    Scratch(docs.sparkSession, "toxicity")
    chosen = grades.where("doc_id is not null and grade is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = pa.array([f.tobytes() for f in _features(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("grade"), batch.column("doc_id"), found], names=["grade", "doc_id", "features"])

    table = texts.select("grade", "doc_id", "text").mapInArrow(batches, "grade int, doc_id long, features binary").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    return fit([np.frombuffer(v.as_buffer(), np.int32) for v in table.column("features")], table.column("grade").to_numpy())


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """All columns of ``docs`` but any of the same names, plus severity and toxicity.

    severity is the expected grade, toxicity the probability of a grade above
    0. A text without words, or null, has the grades' base rate.
    """
    Scratch(docs.sparkSession, "toxicity")
    docs = docs.drop("severity", "toxicity")

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = np.array([model.weights[f].sum(dtype=np.float64) for f in _features(batch.column("text"))], np.float64)
            above = model.above(found)
            extra = [above.sum(axis=1), above[:, 0] if above.shape[1] else np.zeros(len(found))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, extra)], names=[*batch.schema.names, "severity", "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(batches, f"{fields}, severity double, toxicity double")


def label_grades(labels: DataFrame) -> DataFrame:
    """Severity grades from (doc_id, quality, toxic): 0 not toxic, 1 toxic, 2 toxic and of low quality too."""
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    return labels.select("doc_id", grade.alias("grade"))
