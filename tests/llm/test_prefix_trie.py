"""The trie of common beginnings against brute force. All chats here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from feedmart.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def brute_trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes, straight from their definition."""
    members: dict[tuple, list[int]] = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in ids if len(chats[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(m) == len(node) + 1 for m in below)
        rows.append((min(ids), len(node), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def random_chats(rng: random.Random, n: int) -> dict[int, list[tuple[str, str]]]:
    chats: dict[int, list[tuple[str, str]]] = {}
    for _ in range(n):
        base = rng.choice(list(chats.values()) or [[]])
        turns = base[: rng.randint(0, 9)] + [(rng.choice("ab"), rng.choice(["", "é", "hello", "yes"])) for _ in range(rng.choice([0, 0, 1, 2, 5]))]
        chats[rng.choice([-1, 1, 1, 1]) * rng.randint(0, 10**6)] = turns
    return chats


@pytest.mark.parametrize("shard", [1, 7, 60, 1 << 20])
def test_nodes_equal_brute_force(spark, shard):
    rng = random.Random(shard)
    chats = random_chats(rng, 250)
    chats |= {10**7 + i: [("a", "hello")] for i in range(60)} | {5: []}
    rows = [(c, t, role, text, 0, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, side string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = prefix_trie.prefix_trie(messages, ids, shard)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=repr) == brute_trie(chats)


def test_nulls_ties_and_no_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, None, None, None), (1, 0, "a", "x"), (2, 0, "", ""), (2, 5, "a", "x"), (None, 0, "a", "x")]
    rows += [(c, 1, "b", t) for c in (3, 4) for t in ("p", "q", "q")[:: 1 if c == 3 else -1]]
    rows += [(9, t, "a", "word " * 9) for t in range(3000)] + [(8, 0, "a", "long " * 200_000)]
    found = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 1 + 2 + 3 + 3000 + 1
    assert found[1, 0].n_convs == 6 and found[1, 2].n_convs == 2 and found[3, 3].n_convs == 2
    assert found[1, 0].saved_bytes == 1 + 3 and found[1, 0].n_leaves == 4
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_find_close():
    rng = np.random.default_rng(1)
    for n in (1, 2, 40, 3000):
        is_open, depth = [], 0
        for left in range(2 * n, 0, -1):
            is_open.append(depth == 0 or (depth < left and rng.random() < 0.55))
            depth += 1 if is_open[-1] else -1
        stack, partner = [], {}
        for i, o in enumerate(is_open):
            if o:
                stack.append(i)
            else:
                partner[stack.pop()] = i
        opens = np.flatnonzero(is_open)
        assert prefix_trie.Parentheses(np.array(is_open)).find_close(opens).tolist() == [partner[i] for i in opens]
