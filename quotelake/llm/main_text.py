"""Main text of web pages, by a tree-structured graphical model over their elements.

Every block element is a node with two states, content or not. Its tag, the words of its class, id and
role and its share of link text give a log-linear potential; every pair of parent and child adds one if
the two differ. Sum-product messages go up the tree and down again and give each node's
exact marginal. The weights are trained on labelled pages by the gradient of the likelihood, which these
marginals give as well. Text under a node whose marginal is below one half is left out.
"""

import math
import re
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.llm.labelled_pages import labelled_pages

#: Elements without an end tag, and those whose content is never text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title iframe object svg math select textarea button".split())
#: Elements that can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
#: Hidden elements that end where the next one of their kind starts.
UNNESTED = frozenset(["select", "button"])
#: Elements within a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr img br".split()
)
#: Elements that an opening tag closes if they are still open: a paragraph by any block, items by items.
CLOSED_BY_BLOCK = frozenset(["p"])
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements whose tag says what part of a page they are.
SECTIONS = frozenset("article aside dialog footer form header main nav".split())
WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")


class Node:
    """An element: its parent, its features' source and its share of the page's text."""

    __slots__ = ("tag", "names", "parent", "children", "chars", "linked", "label")

    def __init__(self, tag: str, names: str, parent: "Node | None", label: int | None):
        self.tag, self.names, self.parent, self.label = tag, names, parent, label
        self.children: list[Node] = []
        self.chars = self.linked = 0
        if parent is not None:
            parent.children.append(self)


class PageTree(HTMLParser):
    """Block elements of a page as a tree, and its text in page order.

    Inline elements belong to the block they stand in. ``blocks`` has (node, text) for each unbroken run
    of text in a block.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", "", None, None)
        self.nodes = [self.root]
        self.blocks: list[tuple[Node, str]] = []
        self.run: list[str] = []
        #: An open hidden element and the open ones inside it.
        self.hidden: list[str] = []
        self.links = 0

    def end_run(self) -> None:
        text = SPACE.sub(" ", "".join(self.run)).strip()
        self.run.clear()
        if text:
            self.blocks.append((self.node, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden[:1] == ["head"] and (tag == "body" or len(self.hidden) == 1 and tag not in IN_HEAD):
            self.hidden.clear()
        if self.hidden:
            if tag in UNNESTED and tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
            if tag not in VOID:
                self.hidden.append(tag)
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "br":
            self.run.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag not in INLINE and tag not in ("html", "body"):
            self.end_run()
            self.links = 0
            closes = SIBLINGS.get(tag, ())
            while self.node.parent is not None and (self.node.tag in CLOSED_BY_BLOCK or self.node.tag in closes):
                self.node = self.node.parent
            if tag not in VOID:
                found = dict(attrs)
                names = " ".join(found.get(k) or "" for k in ("class", "id", "role", "aria-label"))
                label = {"1": 1, "0": 0}.get(found.get("data-content") or "", self.node.label)
                self.node = Node(tag, names, self.node, label)
                self.nodes.append(self.node)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
        elif tag == "a":
            if self.links:
                self.hidden.clear()  # what an element holds ends with it
                self.links -= 1
        elif tag not in INLINE and tag not in VOID:
            at = self.node
            while at.parent is not None and at.tag != tag:
                at = at.parent
            if at.parent is not None:
                self.hidden.clear()
                self.end_run()
                self.node = at.parent

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.run.append(data)
            self.node.chars += len(data)
            if self.links:
                self.node.linked += len(data)


def parsed(page: str) -> PageTree:
    """The tree of a page; a page cut short ends where it ends."""
    tree = PageTree()
    tree.feed(page)
    tree.close()
    tree.end_run()
    return tree


def features(node: Node) -> list[str]:
    """Names of the features that hold for a node.

    Paragraphs, headings and other plain elements have none by their tag, so they follow what they
    stand in: a short or odd paragraph of an article stays part of it.
    """
    out = ["tag " + node.tag] if node.tag in SECTIONS else []
    above = node.parent
    while above is not None and above.tag not in SECTIONS:
        above = above.parent
    if out and above is not None:
        out.append(f"tag {node.tag} in {above.tag}")
    if out and above is None:
        out.append(f"tag {node.tag} outermost")
    out += ["name " + w for w in set(WORD.findall(node.names.lower()))]
    if 2 * node.linked > node.chars:
        out.append("mostly links")
    return out


def _plus(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def marginals(nodes: list[Node], weights: dict[str, float]) -> tuple[list[float], list[tuple[float, float]]]:
    """For every node the probability of content; and for its edge that of a drop and of a rise.

    An edge drops if the parent is content and the child isn't, and rises if only the child is. Its
    weights depend on whether the child has features. Parents stand first in ``nodes``. The edges of
    the page itself carry nothing, as it joins unlike parts.
    """
    place = {id(n): i for i, n in enumerate(nodes)}
    parent = [place[id(n.parent)] if n.parent is not None else 0 for n in nodes]
    found = [features(n) for n in nodes]
    up = [sum(weights.get(f, 0.0) for f in fs) for fs in found]
    edge = [(weights["drop " + kind(fs)], weights["rise " + kind(fs)]) for fs in found]
    sent = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        if parent[i]:
            drop, rise = edge[i]
            sent[i] = _plus(up[i], drop) - _plus(up[i] + rise, 0.0)
            up[parent[i]] += sent[i]
    total, edges = up[:], [(0.0, 0.0)] * len(nodes)
    for i in range(1, len(nodes)):
        if parent[i]:
            drop, rise = edge[i]
            above = total[parent[i]] - sent[i]
            total[i] += _plus(above, rise) - _plus(above + drop, 0.0)
            whole = _plus(_plus(above + up[i], 0.0), _plus(above + drop, up[i] + rise))
            edges[i] = math.exp(above + drop - whole), math.exp(up[i] + rise - whole)
    return [1 / (1 + math.exp(-max(-50.0, min(50.0, t)))) for t in total], edges


def kind(found: list[str]) -> str:
    """Kind of the edge above a node with these features."""
    return "named" if found else "plain"


def train(pages: Iterable[str], rounds: int = 200, rate: float = 0.5) -> dict[str, float]:
    """Weights fitted to pages whose elements carry ``data-content`` 1 or 0 (inherited by what they hold).

    Gradient ascent on the likelihood of the labels: what holds for them against what the model expects.
    Steps are scaled by each weight's past gradients, so that rare names are learnt as well.
    """
    trees = [parsed(p).nodes for p in pages]
    weights, past = {"drop named": 0.0, "rise named": -4.0, "drop plain": -4.0, "rise plain": -4.0}, {}
    for _ in range(rounds):
        change: dict[str, float] = {}
        for nodes in trees:
            for node, p, (drop, rise) in zip(nodes, *marginals(nodes, weights)):
                if node.label is None:
                    continue
                found = features(node)
                gaps = [(f, node.label - p) for f in found]
                if node.parent.label is not None:
                    gaps.append(("drop " + kind(found), (node.label < node.parent.label) - drop))
                    gaps.append(("rise " + kind(found), (node.label > node.parent.label) - rise))
                for f, gap in gaps:
                    change[f] = change.get(f, 0.0) + gap
        for f, c in change.items():
            past[f] = past.get(f, 1e-6) + c * c
            weights[f] = weights.get(f, 0.0) + rate * c / math.sqrt(past[f])
    return weights


def extract(page: str, weights: dict[str, float]) -> str:
    """Text of the content blocks, in page order, joined by line feeds."""
    tree = parsed(page)
    content = {id(n) for n, p in zip(tree.nodes, marginals(tree.nodes, weights)[0]) if p >= 0.5}
    return "\n".join(text for node, text in tree.blocks if id(node) in content)


def main_text(page: Column, weights: dict[str, float] | None = None) -> Column:
    """Main text of an html column; null and empty pages give an empty text.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one line feed. ``weights`` come from ``train``, by default on the library's labelled pages.
    """
    weights = weights or train(labelled_pages())

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py() or "", weights) for p in pages], pa.string())

    return run(page)
