"""SimHash groups against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from feedmart.llm import simhash
from feedmart.llm.components import connected_components
from feedmart.llm.scratch import Scratch


def brute_print(text: str | None, k: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest key reachable over pairs of values that differ in few bits."""
    out, left = {}, sorted(values)
    while left:
        first = left.pop(0)
        queue = [first]
        while queue:
            a = queue.pop()
            out[a] = first
            near = [b for b in left if (values[a] ^ values[b]).bit_count() <= radius]
            left = [b for b in left if b not in near]
            queue += near
    return out


@pytest.mark.parametrize("radius, group", [(2, 4096), (2, 3), (1, 5), (3, 4096)])
def test_links_connect_all_close_fingerprints(spark, radius, group):
    rng = random.Random(radius * 10 + group)
    values = {rng.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1, 1 << 63}
    for _ in range(450):  # chains of small changes
        value = rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            value ^= 1 << bit
        values.add(value)
    ids = dict(enumerate(sorted(values, key=hash)))
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in ids.items()]
    scratch = Scratch(spark, "test")
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), scratch, radius, group)
    found = {r.id: r.component for r in connected_components(links, scratch).collect()}
    assert {i: found.get(i, i) for i in ids} == components(ids, radius)


def test_close_pairs_are_all_pairs_within_the_radius():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 7, dtype=np.uint64)
    values = base[rng.integers(0, 7, 300)] ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    place = np.arange(300)
    found = {(int(a), int(b)) for part in simhash.close_pairs(values, place + 1, np.full(300, 300), 2) for a, b in zip(*part, strict=True)}
    assert found == {(i, j) for i in range(300) for j in range(i + 1, 300) if (int(values[i]) ^ int(values[j])).bit_count() <= 2}


def test_near_duplicates(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["Ab", "c", "dé", "f\tg", "h", "ik", "L"], k=n)) for n in (1, 2, 3, 30, 400, 9000)]
    texts += [None, "", " \n", "zero", texts[3].upper(), texts[4]]
    for i in range(20):
        words = texts[4].split()
        words[9 * i] = "changed"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    found = simhash.near_duplicates(spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, id int, component int"))
    prints = {i: brute_print(t) for i, t in rows}
    groups = components(prints, 2)
    assert sorted(map(tuple, found.collect())) == [(i, f"{prints[i]:016x}", groups[i]) for i, _ in rows]
    assert len(set(groups.values())) < len(rows) - 5


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(7, "one two three four"), (7, "five six seven eight"), (3, "five six seven eight"), (9, "one two three four"), (None, "one two three four")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, None), (3, 3), (7, 3), (7, 3), (9, 3)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
