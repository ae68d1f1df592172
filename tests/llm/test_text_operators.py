"""Text operators against brute force, round trips and held-out rows.

All texts, pages and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedmart.llm import (
    contamination,
    conversations,
    encoding,
    fingerprints,
    near_duplicates,
    page_text,
    repeats,
    token_counts,
    toxicity,
)
from feedmart.llm.scratch import Scratch

DOCS = "doc_id long, text string, keys int, component string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Fresh prose, exact and near copies, a passage shared by several texts, and odd rows."""
    rng = random.Random(5)
    rows = [prose(rng, n) for n in (0, 1, 2, 3, 40, 60, 80, 90, 120, 2000)]
    base, passage = prose(rng, 100), prose(rng, 45)
    rows += [base, base.upper(), base]
    for i in range(12):
        words = base.split()
        words[7 * i] = "changed"
        rows.append(" ".join(words))
    rows += [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(3)] + ["x" * 900, " \n\t ", "<|endoftext|> a  b\n\n c"]
    return [*enumerate(rows), (900, None), (4, rows[4]), (None, rows[5])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], DOCS)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def shingles_of(text: str | None, k: int) -> frozenset:
    w = words_of(text)
    return frozenset(tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))) if w else frozenset()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets: dict[int, list] = {}
    for i, t in texts:
        if i is not None:
            sets.setdefault(i, []).append(shingles_of(t, 3))
    part = {i: i for i in sets}
    for _ in part:
        for a in sets:
            for b in sets:
                if any(x and y and 100 * len(x & y) >= 85 * len(x | y) for x in sets[a] for y in sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    rows = near_duplicates.near_duplicates(docs, words=3, percent=85).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == part
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in rows)
    assert Counter(r.n_shingles for r in rows) == Counter(len(shingles_of(t, 3)) for _, t in texts)


def test_repeats_equal_a_count_of_all_strings(docs, texts):
    length, raw = 200, [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[j : j + length] for _, b in raw for j in range(len(b) - length + 1))
    want: Counter = Counter()
    for i, b in raw:
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - length + 1):
            if seen[b[j : j + length]] > 1:
                gone[j : j + length] = True
        spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(b) else 0
        want[i, len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone])] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect())
    assert [k[:4] for k in got - want] == [k[:4] for k in want - got]
    assert got == want


def test_counts_ids_and_decoded_text_equal_the_library(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = [(i, t or "", library.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    counts = Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs).collect())
    assert counts == Counter((i, len(t.encode()), len(ids), len(ids) > 512) for i, t, ids in found)
    encoded = encoding.encode(docs)
    ids = Counter((r.doc_id, r.n_tokens, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in encoded.collect())
    assert ids == Counter((i, len(ids), tuple(ids)) for i, _, ids in found)
    assert Counter((r.doc_id, r.text) for r in encoding.decode(encoded).collect()) == Counter((i, t) for i, t, _ in found)


def test_fingerprints_estimate_generalised_jaccard(docs, texts):
    rows = fingerprints.neighbour_likeness(docs).collect()
    order = sorted(texts, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, r[1] or ""))
    want, errors = Counter(), []
    bags = {}
    for (i, t), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        t, n = t or "", len(t or "") // 3
        edited = t[: len(t) - n] + (after or "")[:n]
        want[i, len(t), hashlib.sha256(edited.encode()).hexdigest()] += 1
        a, b = (Counter(zip(words_of(x), words_of(x)[1:], strict=False)) for x in (t, edited))
        bags[i, len(t)] = sum((a & b).values()) / max(1, sum((a | b).values()))
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == want
    errors = [r.near_edited - bags[r.doc_id, r.n_chars] for r in rows if r.n_chars > 200]
    assert abs(np.mean(errors)) < 0.05 and np.max(np.abs(errors)) < 0.2
    by_text = {}
    for r in fingerprints.fingerprints(docs).collect():
        by_text.setdefault(dict(texts)[r.doc_id], set()).add(r.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_contained_items_equal_exact_containment(spark, docs, texts):
    passage = " ".join(texts[-9][1].split()[22:60])
    items = [(1, passage), (2, texts[6][1]), (3, "not in any text at all, as far as anyone can see"), (4, None), (5, ""), (6, "two words")]
    items += [(7, " ".join(words_of(texts[6][1])[9:12])), (8, words_of(texts[8][1])[40].upper()), (9, "changed")]
    want = set()
    for i, t in texts:
        for k, item in items:
            s = shingles_of(item, 5)
            if 0 < len(words_of(item)) < 5:
                if f" {' '.join(words_of(item))} " in f" {' '.join(words_of(t))} ":
                    want.add((i, k))
                continue
            if s and len(s & shingles_of(t, 5)) >= 0.8 * len(s):
                want.add((i, k))
    got = contamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert want and {(r.doc_id, r.item_id) for r in got} == want


def test_toxic_texts_are_told_on_held_out_rows(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        grade = (i % 5 == 0) + (i % 15 == 0)
        rows.append((i, " ".join([prose(rng, 30), *rng.sample(["vilest", "vilely", "vilen", "foulish"], grade + 1)] if grade else [prose(rng, 30)]), grade))
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.train(table.where("doc_id < 400"), table.select("doc_id", "grade"))
    assert list(model.thresholds) == sorted(model.thresholds)
    scored = toxicity.score(table.where("doc_id >= 400"), model).collect()
    right = sum((r.toxicity >= 0.5) == (r.grade > 0) for r in scored)
    assert right >= 0.97 * len(scored)
    mean = [np.mean([r.severity for r in scored if r.grade == k]) for k in range(3)]
    assert mean[0] < mean[1] < mean[2]


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=/a>Menu</a></nav>
<article><h1>A title &amp; more</h1><p>First   part<br>of the story.<p>Second part, with <b>bold</b> words.</article>
<div class="comments"><p>Nice story, thanks!</p></div><footer>Imprint</footer></body></html>"""


def test_page_text_is_the_article(spark):
    rows = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", PAGE.replace("article>", "section>").replace("<section", '<section class="post-content"'))]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.page_texts(pages, page_text.train(pages)).collect()}
    text = "A title & more\n\nFirst part of the story.\n\nSecond part, with bold words."
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and got[4] == got[1]


LONG = "<p>" + "A sentence that goes on and on for a while, as told here. " * 6 + "</p>"


@pytest.mark.parametrize(
    "part",
    [
        f"<aside>{LONG}</aside>",
        f"<div class='sidebar'>{LONG}</div>",
        f"<div class='cookie-notice'>{LONG * 2}</div>",
        f"<div class='comments'>{LONG * 3}</div>",
        f"<section class='comments'><article class='post'>{LONG}</article><article class='post'>{LONG}</article></section>",
        "<![foo[bar]]>",
        "<![ x ]>",
        "<![CDATA[ x > y ]]>",
        "<![",
    ],
)
@pytest.mark.parametrize("page", ["<main>{}{}</main>", "<div class='layout with-sidebar'><div>{}</div>{}</div>"])
def test_parts_set_aside_are_left_out(part, page):
    model = page_text.PageModel.from_counts({("nodes", 0): 50, ("nodes", 1): 50})
    story = LONG.replace("A sentence", "The story")
    html = f"<html><body class='has-sidebar'>{page.format(story * 2, part)}</body></html>"
    assert page_text.extract(html, model) == "\n\n".join([" ".join(story[3:-4].split())] * 2)


def test_marginals_equal_a_sum_over_all_labellings():
    model = page_text.PageModel.from_counts({("nodes", 0): 50, ("nodes", 1): 50, ("child 0", 1): 20, ("child 1", 1): 70, ("links most", 0): 9})
    tree = page_text.PageTree("<div><p>One<p><a>Two</a></div><div class=comments><ul><li>Three</ul></div><article>Four</article>")
    total, content = 0.0, np.zeros(len(tree.nodes))
    for labels in itertools.product(range(3), repeat=len(tree.nodes)):
        score = page_text.NEVER * (labels[0] > 0)
        for node, label in zip(tree.nodes, labels, strict=True):
            score += model.scores(node)[label]
            if node.parent >= 0:
                score += model.step(node)[labels[node.parent]][label]
        total += np.exp(score)
        content += np.exp(score) * (np.array(labels) == 1)
    assert np.allclose(model.marginals(tree), content / total)


@pytest.mark.parametrize(
    "start",
    [
        "<select><option>A<option>B</select>",
        "<datalist><option>A<option>B</datalist>",
        "<select><option>A<select><option>B</select>",
        "<head><title>t</title><meta charset=utf-8><body>",
        "<head><title>t</title>",
        "<head><noscript><style>p{}</style></head>",
    ],
)
def test_text_after_left_out_end_tags_is_read(start):
    assert [text for _, text in page_text.PageTree(f"{start}<p>Story</p>").blocks] == ["Story"]


def test_each_speaker_becomes_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (None, 0, None, "who?"), (2, 0, "system", "alone")]
    got = conversations.perspective_messages(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, speaker int")).collect()
    seen = {(r.conv_id, r.perspective, r.turn): (r.rendered, r.rendered[r.train_from : r.train_to] if r.train_from else None) for r in got}
    assert len(got) == len(seen) == 8
    assert seen[1, "ann", 1] == ("<|im_start|>assistant\nHi <| im_end|><|im_end|>\n", "Hi <| im_end|><|im_end|>")
    assert seen[1, "bob", 1] == ("<|im_start|>user name=ann\nHi <| im_end|><|im_end|>\n", None)
    assert seen[1, "ann", 0] == seen[1, "bob", 0] == ("<|im_start|>system\nBe kind.<|im_end|>\n", None)
    assert seen[None, "unknown", 0][1] == "who?<|im_end|>" and seen[2, None, 0][1] is None


def test_words_are_dropped_once_they_are_encoded(spark, monkeypatch):
    made = []
    monkeypatch.setattr(encoding, "Scratch", lambda *a: made.append(Scratch(*a)) or made[-1])
    encoded = encoding.encode(spark.createDataFrame([(1, "one two two"), (2, None)], "doc_id long, text string"))
    stored = spark.read.parquet(f"{made[0].root}/split")
    assert stored.where("words is not null").count() == 0 < stored.where("doc_id is not null").count()
    assert sorted((r.doc_id, r.n_tokens > 0) for r in encoded.collect()) == [(1, True), (2, False)]


def test_shuffle_files_go_once_a_table_is_stored(spark):
    def files() -> int:
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return sum(f.getName().startswith("shuffle_") for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllFiles()))

    before = files()
    scratch = Scratch(spark, "shuffled")
    saved = scratch.save(spark.range(1000).repartition(3, "id"), "numbers")
    assert files() <= before
    assert saved.count() == 1000


def test_fitting_takes_little_memory_besides_the_features():
    rng = np.random.default_rng(3)
    features = [np.unique(rng.integers(0, toxicity.FEATURES, 5000, np.int32)) for _ in range(2000)]
    tracemalloc.start()
    try:
        toxicity.fit(features, np.arange(2000) % 2)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
