"""Main text of web pages by a tree-structured graphical model.

Every element that holds blocks of text is a node with a hidden label: frame,
content or aside. A node's features (tag, class and id words, length, share of
link text) speak for content or against it, and each parent speaks for its
children's labels and they for its own. Asides such as sidebars, notices and
comments look like any content; only their names tell them, and nothing in them
is content again. Messages passed from the leaves to the root and back give each
node's exact marginal. All potentials are counts from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.scratch import Scratch

# The model is fitted on this many labelled pages at most, chosen by a hash of page_id.
TRAINING_PAGES = 2000
# Elements that flow within a line of text; all others start a block of their own.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("datalist head iframe noscript object script select style svg template textarea title".split())
# Elements that a head can hold; any other ends it, as its end tag can be left out.
IN_HEAD = set("base basefont bgsound head html link meta noscript script style template title".split())
# Tags by which pages mark their main part, and how far they speak for it, in log odds.
MAIN, MAIN_TRUST = {"article", "main"}, 9.0
# Names by which pages tell boilerplate; they count as seen on PRIOR pages each.
BOILERPLATE = set("ad ads advert advertisement aside banner breadcrumb button comment comments cookie disclaimer discussion footer form header menu nav navigation newsletter notice popup promo related replies share sidebar social sponsored subscribe widget".split())
# Those of them that set a part aside with all it holds.
ASIDE = set("ad ads advert advertisement aside comment comments cookie disclaimer discussion newsletter notice popup promo related replies sidebar sponsored".split())
# How far such a name speaks for an aside, in log odds.
ASIDE_TRUST = 5.0
# Class names such as has-sidebar tell what else a page holds, not what an element is.
LAYOUT = ("has", "with", "no", "without")
CONTENT = set("article content entry main post story".split())
PRIOR = 20
# Least share of children whose label differs from their parent's.
LEAST_CHANGE = 0.05
# Log potential of what cannot be.
NEVER = -60.0
# How far one feature of a kind may speak for a label, in log odds. Names and the tags above
# are meant to tell the parts of a page apart; other features only hint at it.
TRUST = {"tag": 1.0, "length": 1.0, "links": 2.0, "name": 5.0}


@dataclass
class Node:
    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    size: int = 0
    linked: int = 0
    # Whether an element around it marks the main part.
    within: bool = False

    @property
    def aside(self) -> bool:
        """Whether its name sets it aside."""
        return self.tag in ASIDE or not ASIDE.isdisjoint(self.names) and self.tag not in ("html", "body", *MAIN)


class PageTree(HTMLParser):
    """Block elements in document order, and each text block with the node that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.blocks, self.parts = [Node("#page", -1)], [], []
        self.at = self.links = 0
        # Tags of the open elements that are not shown, outermost first.
        self.hidden: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.at, text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == ["head"] and tag not in IN_HEAD:
            self.show("head")
        if tag in HIDDEN:
            # A select cannot hold another: the next one ends it.
            if tag == "select":
                self.show(tag)
            self.hidden.append(tag)
        elif self.hidden:
            return
        elif tag in INLINE:
            self.links += tag == "a"
            self.parts.append(" " if tag == "br" else "")
        else:
            self.end_block()
            self.links = 0
            # A paragraph, list item or cell ends where the next one begins.
            if tag in ("li", "dt", "dd", "tr", "td", "th") and self.nodes[self.at].tag in (tag, "p"):
                self.leave({tag})
            elif self.nodes[self.at].tag == "p":
                self.at = self.nodes[self.at].parent
            if tag not in VOID:
                given = [v.lower() for k, v in attrs if k in ("class", "id", "role", "itemprop") and v]
                words = [re.findall(r"[a-z]+", name) for value in given for name in value.split()]
                above = self.nodes[self.at]
                names = [w for name in words if name and name[0] not in LAYOUT for w in name]
                self.nodes.append(Node(tag, self.at, names, within=above.within or above.tag in MAIN))
                self.at = len(self.nodes) - 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.show(tag)
        elif self.hidden:
            return
        elif tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        else:
            self.end_block()
            self.leave({tag})

    def show(self, tag: str) -> None:
        """Close the innermost hidden element of this tag, if there is one, and all inside it."""
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass

    def leave(self, tags: set[str]) -> None:
        """Close the innermost open element of these tags, if there is one, and all inside it."""
        i = self.at
        while i > 0 and self.nodes[i].tag not in tags:
            i = self.nodes[i].parent
        if i > 0:
            self.at = self.nodes[i].parent

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.show("head")
        if not self.hidden:
            self.parts.append(data)
            self.nodes[self.at].size += len(data)
            self.nodes[self.at].linked += len(data) * bool(self.links)

    def unknown_decl(self, data: str) -> None:
        """Sections of unknown kinds hold no text."""

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a marked section; one of no known kind ends like a comment, at the next ``>``."""
        if self.rawdata.startswith("<![CDATA[", i):
            end = self.rawdata.find("]]>", i)
            return end + 3 if end >= 0 else -1
        return self.rawdata.find(">", i) + 1 or -1


def features(node: Node) -> list[str]:
    length = min(6, node.size.bit_length() // 2)
    link = "none" if not node.linked else "some" if 2 * node.linked < node.size else "most"
    # Comments may be articles of their own within the main part.
    tag = "part" if node.within and node.tag in MAIN else node.tag
    return [f"tag {tag}", f"length {length}", f"links {link}", *(f"name {w}" for w in sorted(set(node.names)))]


def known_labels(tree: PageTree) -> list[int] | None:
    """Labels of a page whose markup names its one main part; None for other pages."""
    if sum(n.tag in MAIN for n in tree.nodes) != 1:
        return None
    labels = []
    for node in tree.nodes:
        inside = node.tag in MAIN or (node.parent >= 0 and labels[node.parent])
        labels.append(int(inside and node.tag not in BOILERPLATE and not BOILERPLATE & set(node.names)))
    return labels


@dataclass(frozen=True)
class PageModel:
    """Log potentials: content against frame for each feature, and child by parent for these two labels."""

    feature: dict[str, float]
    child: np.ndarray

    @staticmethod
    def from_counts(counts: dict[tuple[str, int], int]) -> PageModel:
        counts = Counter(counts)
        for word in BOILERPLATE:
            counts[f"tag {word}", 0] += PRIOR
            counts[f"name {word}", 0] += PRIOR
        for word in CONTENT:
            counts[f"tag {word}", 1] += PRIOR
            counts[f"name {word}", 1] += PRIOR
        total = [counts["nodes", k] + 2 * PRIOR for k in (0, 1)]
        words = {w for w, _ in counts if " " in w and not w.startswith("child")}
        feature = {w: float(np.log((counts[w, 1] + 0.5) / total[1]) - np.log((counts[w, 0] + 0.5) / total[0])) for w in words}
        for w, x in feature.items():
            kind, name = w.split(" ", 1)
            trust = TRUST["name" if name in BOILERPLATE | MAIN else kind]
            feature[w] = min(trust, max(-trust, x))
        feature |= {f"tag {word}": MAIN_TRUST for word in MAIN}
        child = np.array([[counts[f"child {a}", b] + 1.0 for b in (0, 1)] for a in (0, 1)])
        child = np.maximum(child, LEAST_CHANGE * child.sum(axis=1, keepdims=True))
        return PageModel(feature, np.log(child / child.sum(axis=1, keepdims=True)))

    def scores(self, node: Node) -> list[float]:
        """How the node's features speak for a frame, for content and for an aside."""
        found = {f: self.feature.get(f, 0.0) for f in features(node)}
        content = sum(found.values())
        if not node.aside:
            return [0.0, content, content]
        # Apart from its name, an aside may look like content.
        return [0.0, content, ASIDE_TRUST + sum(x for f, x in found.items() if f.split(" ")[1] not in BOILERPLATE)]

    def step(self, node: Node) -> list[list[float]]:
        """Log potentials of a node's label (columns) given its parent's (rows)."""
        even = float(np.log(0.5))
        begin = even if node.aside else NEVER
        return [[*self.child[0], begin], [*self.child[1], begin], [NEVER, NEVER, 0.0]]

    def marginals(self, tree: PageTree) -> np.ndarray:
        """P(content) of every node, by messages up and then down the tree."""
        n, labels = len(tree.nodes), range(3)
        own = [self.scores(node) for node in tree.nodes]
        # The page itself is the frame around its content.
        own[0] = [own[0][0], own[0][1] + NEVER, own[0][2] + NEVER]
        pair, up = [self.step(node) for node in tree.nodes], [[0.0] * 3 for _ in range(n)]
        for i in range(n - 1, 0, -1):
            up[i] = [_log_sum([pair[i][a][b] + own[i][b] for b in labels]) for a in labels]
            above = own[tree.nodes[i].parent]
            for a in labels:
                above[a] += up[i][a]
        # own now holds all messages from below.
        whole = [own[0]] * n
        for i in range(1, n):
            rest = [x - y for x, y in zip(whole[tree.nodes[i].parent], up[i], strict=True)]
            down = [_log_sum([rest[a] + pair[i][a][b] for a in labels]) for b in labels]
            top = max(down)
            whole[i] = [own[i][b] + down[b] - top for b in labels]
        return np.array([exp(w[1] - _log_sum(w)) for w in whole])


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + log(sum(exp(x - top) for x in values))


def train(pages: DataFrame, most: int = TRAINING_PAGES) -> PageModel:
    """Count potentials over labelled pages: those whose markup names one main part; at most ``most`` are read."""
    Scratch(pages.sparkSession, "page-text")
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    # Chosen by id first, so that no task holds the pages themselves.
    ids = marked.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(most)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in it:
            for html in batch.column("html").to_pylist():
                tree = PageTree(html)
                if (labels := known_labels(tree)) is None:
                    continue
                for node, label in zip(tree.nodes, labels, strict=True):
                    counts.update((f, label) for f in ("nodes", *features(node)))
                    if node.parent >= 0:
                        counts[f"child {labels[node.parent]}", label] += 1
        yield pa.RecordBatch.from_pydict({"what": [w for w, _ in counts], "label": [k for _, k in counts], "n": list(counts.values())}, schema=pa.schema([("what", pa.string()), ("label", pa.int32()), ("n", pa.int64())]))

    chosen = marked.join(F.broadcast(ids), "page_id").select("html")
    rows = chosen.mapInArrow(batches, "what string, label int, n long").groupBy("what", "label").agg(F.sum("n").alias("n"))
    return PageModel.from_counts({(r.what, r.label): r.n for r in rows.collect()})


def extract(html: str | None, model: PageModel) -> str:
    """The blocks of text whose nodes are content, in page order, two line feeds apart."""
    if not html:
        return ""
    tree = PageTree(html)
    likely = model.marginals(tree)
    return "\n\n".join(text for node, text in tree.blocks if likely[node] >= 0.5)


def page_texts(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; a page without content, or null, has an empty text."""
    Scratch(pages.sparkSession, "page-text")

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            texts = [extract(html, model) for html in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(batches, "page_id long, url string, text string, n_chars long")
