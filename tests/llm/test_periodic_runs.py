"""Runs of repeated phrases against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from feedmart.llm import periodic_runs


def brute_runs(words: list, least: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        a = 0
        while a + q < len(words):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            if b - a + q >= max(least, 4 * q):
                found.setdefault((a, b - a + q), q)
            a = b + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def repetitive(rng: random.Random, n: int, letters: int) -> list[int]:
    """Symbols with phrases repeated at many lengths, phrases within phrases included."""
    out: list[int] = []
    while len(out) < n:
        phrase = rng.choices(range(letters), k=rng.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 40, 70]))
        if rng.random() < 0.3:
            phrase = phrase[:9] * rng.randint(2, 7) + phrase
        out += (phrase * rng.randint(1, 9))[: rng.randint(1, 600)]
    return out[:n]


@pytest.mark.parametrize("letters", [2, 3, 50])
def test_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    texts = [repetitive(rng, rng.choice([0, 1, 5, 6, 40, 300, 900]), letters) for _ in range(120)]
    texts += [[1] * 500, [1, 2] * 200, list(range(300)), []]
    words = np.array([w for t in texts for w in t], np.uint64)
    found = periodic_runs.find_runs(words, np.array([len(t) for t in texts]))
    found = sorted(tuple(r) for r in found.tolist() if r[2] >= 6)
    assert found == [(i, *run) for i, t in enumerate(texts) for run in brute_runs(t)]


def test_collapsed_texts(spark):
    rng = random.Random(4)
    texts = [" ".join(f"é{w}" for w in repetitive(rng, n, 9)) for n in (30, 200, 1500, 60_000)]
    texts += [None, "", " \t\n ", "go  go\tgo go\n go go ", "a b c", " x y  x y x y x y x y x y", texts[1]]
    rows = [*enumerate(texts), (None, "no no no no no no no"), (3, "Go go go go go go go")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, runs int, n_words string")

    def expected(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words) if len(words) < 50_000 else None
        drop = {i for a, n, q in runs or [] for i in range(a + q, a + n)}
        return doc_id, len(words), runs, None if runs is None else " ".join(w for i, w in enumerate(words) if i not in drop)

    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()]
    long = [r for r in found if r[1] == 60_000]
    assert len(long) == 1 and len(long[0][2]) > 100
    short = sorted((r for r in found if r[1] != 60_000), key=repr)
    assert short == sorted((e for e in (expected(*r) for r in rows) if e[1] != 60_000), key=repr)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
