"""Extract the main text of web pages with a tree-structured graphical model.

Every DOM element is a node with two states: it leads to content or not. A node has a
potential from its features, and each parent-child pair one from both states. Messages
passed from the leaves up and from the root down give every node's exact marginal, so an
element is judged by what it holds as well as by what holds it. Text is kept where the
marginal is above one half.

The model learns from labelled pages. Pages that mark their article themselves
(``article`` or ``main`` elements) label their own nodes; a bounded number of them
is enough. A few written examples add what such pages may lack, like comments inside an article.
All of them are also learned with the article in a plain ``div`` or ``section``, so that
pages without marks are read too. NULL or empty html gives an empty text, and broken
markup is read as far as it goes. Line breaks inside a block count as white space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 400
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template title head select textarea button svg iframe object".split())
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time u var wbr".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
PLAIN_TAGS = {"article": "div", "main": "section"}
OTHER_TAGS = frozenset("nav header footer aside form menu dialog".split())
OTHER_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|sidebar|menu|nav\w*|"
    r"comments?|replies|reply|share|social|related|footer|header|breadcrumbs?|newsletter|subscribe|popup|modal)(?:$|[\s_-])"
)
CONTENT_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:article|content|post|entry|story|body|main|text)(?:$|[\s_-])")
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
N_FEATURES = 11
# Written training pages: parts inside and outside an article that do not belong to its text.
EXAMPLES = [
    "<body><div class=notice><p>We use cookies here.</p></div><article><h1>Title</h1><p>First part of it.</p>"
    "<aside><p>See also this one.</p></aside><section class=comments><h2>Comments</h2><div><p>I liked it.</p></div></section></article></body>",
    "<body><div class=sidebar><p>Latest news of today.</p></div><main><div class=content><h2>Title</h2><p>Some text.</p>"
    "<ul><li>One point</li></ul><div class=ad><p>Buy now and save.</p></div><form><p>Your name</p></form></div></main></body>",
    "<body><header><p>Name of the site</p></header><nav><a href='/'>Home</a><ul><li><a href='/news'>News</a></li></ul></nav>"
    "<article><h1>Title</h1><p>First part of it.</p><p>Second part of it.</p></article><footer><p>All rights reserved.</p></footer></body>",
    "<body><nav><a href='/'>Start</a></nav><article><h2>A longer title</h2><p>It began on a cold morning.</p><p>Nobody knew why it ended.</p>"
    "</article><div class=comments><p>Great read</p></div><footer>Write to us</footer></body>",
]


class Tree(HTMLParser):
    """Elements in page order (parents first) and the pieces of text they hold."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents = ["html"], [""], [-1]
        self.pieces: list[tuple[int, str]] = []
        self.breaks: list[int] = []
        self.open = [0]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in CLOSES_P:
            self._end("p", INLINE)
        if tag == "li":
            self._end("li", INLINE | {"p"})
        if tag not in INLINE:
            self.breaks.append(len(self.pieces))
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag in VOID:
            return
        self.tags.append(tag)
        self.names.append(" ".join(value or "" for name, value in attrs if name in ("class", "id", "role")))
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags) - 1)

    def _end(self, tag: str, through: frozenset) -> None:
        """Close an open ``tag`` that has only elements of ``through`` inside."""
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name == tag:
                del self.open[depth:]
                return
            if name not in through:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.breaks.append(len(self.pieces))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


def node_features(tree: Tree) -> np.ndarray:
    n = len(tree.tags)
    own, linked = np.zeros(n), np.zeros(n)
    for node, data in tree.pieces:
        own[node] += len(data.split())
    for node in range(n - 1, 0, -1):
        if tree.tags[node] == "a":
            linked[node] = own[node]
        own[tree.parents[node]] += own[node]
        linked[tree.parents[node]] += linked[node]
    tags, names = tree.tags, tree.names
    columns = [
        np.ones(n),
        np.log1p(own) / 5,
        linked / np.maximum(own, 1),
        [tag in CONTENT_TAGS for tag in tags],
        [tag in OTHER_TAGS for tag in tags],
        [bool(OTHER_NAMES.search(name)) for name in names],
        [bool(CONTENT_NAMES.search(name)) for name in names],
        [tag in ("p", "h1", "h2", "h3", "blockquote", "pre") for tag in tags],
        [tag in ("html", "body") for tag in tags],
        [tag in HIDDEN for tag in tags],
        own / max(own[0], 1),
    ]
    return np.array(columns, dtype=float).T


def own_labels(tree: Tree) -> np.ndarray | None:
    """1 inside the page's marked article and on the way to it, 0 elsewhere; None for pages that mark none."""
    if not CONTENT_TAGS.intersection(tree.tags):
        return None
    labels = np.zeros(len(tree.tags), dtype=int)
    for node in range(1, len(tree.tags)):
        tag, name = tree.tags[node], tree.names[node]
        barred = tag in OTHER_TAGS or tag in HIDDEN or OTHER_NAMES.search(name)
        labels[node] = 0 if barred else int(tag in CONTENT_TAGS or labels[tree.parents[node]])
    for node in range(len(tree.tags) - 1, 0, -1):
        labels[tree.parents[node]] |= labels[node] and tree.tags[node] not in HIDDEN
    return labels


def neighbour_columns(tree: Tree, states: np.ndarray) -> np.ndarray:
    """What each node's neighbours add to its log-odds, per unit of the two pair potentials.

    The potentials are those of a content parent with a content child and with another child; pairs
    under another parent have none.
    """
    parents = np.array(tree.parents)
    content = np.bincount(parents[1:], weights=states[1:], minlength=len(states))
    others = np.bincount(parents[1:], minlength=len(states)) - content
    above = states[parents]
    return np.column_stack([above + content, others - above])


def train(pages: list[str], steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and pair potentials that best predict each node from its features and all its neighbours."""
    features, labels = [np.zeros((0, N_FEATURES + 2))], [np.zeros(0)]
    for html in [*pages, *EXAMPLES * (1 + len(pages) // 4)]:
        tree = Tree(html)
        states = own_labels(tree)
        if states is None:
            continue
        # Each page counts twice, the second time with its article in a plain element: many pages do not mark theirs.
        for _ in range(2):
            features.append(np.column_stack([node_features(tree), neighbour_columns(tree, states)])[1:])
            labels.append(states[1:])
            tree.tags = [PLAIN_TAGS.get(tag, tag) for tag in tree.tags]
    x, y = np.concatenate(features), np.concatenate(labels)
    weights, penalty = np.zeros(N_FEATURES + 2), np.eye(N_FEATURES + 2) / max(len(y), 1)
    for _ in range(steps if len(y) else 0):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (chance - y) / len(y) + penalty @ weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x / len(y) + penalty
        weights -= np.linalg.solve(bend, slope)
    return weights[:-2], weights[-2:]


def marginals(tree: Tree, weights: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """P(content) of every node by sum-product: messages from the leaves up, then from the root down."""
    n = len(tree.tags)
    # Log-odds of content from the node itself and everything below it.
    below = (node_features(tree) @ weights).tolist()
    both, parent_only = (float(value) for value in pairs)
    up = [0.0] * n

    def message(odds: float) -> float:
        """Log-odds that one end of a pair sends to the other, from its own log-odds without that pair."""
        return float(np.logaddexp(parent_only, both + odds) - np.logaddexp(0.0, odds))

    for node in range(n - 1, 0, -1):
        up[node] = message(below[node])
        below[tree.parents[node]] += up[node]
    whole = list(below)
    for node in range(1, n):
        above = whole[tree.parents[node]] - up[node]
        # The pair potential of the child's states, summed over the parent's.
        whole[node] += float(np.logaddexp(0.0, both + above) - np.logaddexp(0.0, parent_only + above))
    return 1 / (1 + np.exp(-np.clip(whole, -500, 500)))


def main_text(html: str | None, weights: np.ndarray, pairs: np.ndarray) -> str:
    if not html:
        return ""
    tree = Tree(html)
    content = marginals(tree, weights, pairs) > 0.5
    hidden = np.zeros(len(tree.tags), dtype=bool)
    for node in range(1, len(tree.tags)):
        hidden[node] = hidden[tree.parents[node]] or tree.tags[node] in HIDDEN
    breaks = set(tree.breaks)
    blocks = [[]]
    for place, (node, data) in enumerate(tree.pieces):
        if place in breaks:
            blocks.append([])
        if content[node] and not hidden[node]:
            blocks[-1].append(data)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def some_marked_pages(pages: DataFrame, number: int) -> list[str]:
    """Up to ``number`` different pages that mark their article: those of the lowest hashes, so every run has the same.

    Only hashes are ordered; pages themselves are read once it is known which are wanted.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("html", F.xxhash64("html").alias("hash"))
    lowest = [row["hash"] for row in marked.select("hash").distinct().orderBy("hash").limit(number).collect()]
    if not lowest:
        return []
    wanted = marked.where(F.col("hash") <= lowest[-1]).dropDuplicates(["hash"]).orderBy("hash")
    return [row["html"] for row in wanted.collect()]


def extract_pages(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """page_id, url, text and n_chars of every page; the model learns from at most ``training_pages`` pages."""
    weights, pairs = train(some_marked_pages(pages, training_pages))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(html, weights, pairs) for html in batch["html"]])

    kinds = {field.name: field.dataType.simpleString() for field in pages.schema}
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    texts = pages.select("page_id", "url", "html").mapInPandas(extract, schema)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
