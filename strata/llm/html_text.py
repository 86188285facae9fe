"""Main text of web pages: flat text blocks, judged by a small decision tree.

A page becomes a flat list of text blocks. Each is described by its number of words and its
link density, those of the blocks before and after it, and by what the markup says of the
place it stands in. A decision tree, grown from the labelled blocks below, tells text from
boilerplate.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "marked", "article")

#: Labelled blocks, made up for training: the features in order, then 1 for text. ``links`` is the
#: share of words inside links, ``marked`` a place named as boilerplate, ``article`` one inside an article.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 1 0 0
2 1.0 1 1.0 1 1.0 1 0 0
1 1.0 2 1.0 9 0.0 1 0 0
8 0.0 1 1.0 9 0.0 1 0 0
30 0.0 1 1.0 12 0.0 1 0 0
12 0.1 55 0.0 0 0.0 1 0 0
60 0.0 3 0.0 40 0.0 1 0 0
8 0.0 1 1.0 60 0.0 1 0 0
2 1.0 1 1.0 55 0.0 1 0 0
20 0.0 5 0.0 70 0.0 1 0 0
40 0.0 6 0.2 90 0.0 1 0 0
25 0.0 80 0.0 30 0.0 1 1 0
30 0.0 40 0.0 90 0.1 1 1 0
12 0.0 60 0.0 75 0.0 1 1 0
45 0.1 90 0.0 4 0.5 1 1 0
3 1.0 70 0.0 5 1.0 1 1 0
6 0.0 8 0.0 60 0.0 0 1 1
9 0.0 2 1.0 1 0.0 0 1 1
1 0.0 9 0.0 45 0.0 0 1 1
1 0.0 40 0.0 8 0.2 0 1 1
2 0.0 1 0.0 2 0.0 0 1 1
75 0.0 12 0.0 60 0.0 0 1 1
90 0.1 75 0.0 12 0.1 0 1 1
40 0.3 60 0.0 80 0.0 0 1 1
15 0.4 30 0.0 20 0.1 0 1 1
4 0.0 2 1.0 3 0.0 0 1 1
1 0.0 1 1.0 2 0.0 0 1 1
3 0.0 2 1.0 8 0.0 0 1 1
6 0.2 3 1.0 20 0.3 0 1 1
2 0.0 5 0.6 0 0.0 0 1 1
4 1.0 60 0.0 5 1.0 0 1 0
6 0.9 5 1.0 4 1.0 0 1 0
7 1.0 80 0.0 0 0.0 0 1 0
5 0.0 4 1.0 65 0.0 0 0 1
9 0.0 3 1.0 70 0.1 0 0 1
80 0.0 6 0.0 75 0.0 0 0 1
55 0.1 80 0.0 60 0.0 0 0 1
35 0.2 60 0.0 4 1.0 0 0 1
22 0.0 45 0.0 30 0.0 0 0 1
14 0.0 50 0.0 40 0.0 0 0 1
3 0.0 2 1.0 2 1.0 0 0 0
4 0.0 3 1.0 5 0.8 0 0 0
5 0.0 4 0.5 0 0.0 0 0 0
6 0.2 6 0.8 3 0.0 0 0 0
3 1.0 2 1.0 4 1.0 0 0 0
12 0.8 5 1.0 9 0.9 0 0 0
25 0.9 50 0.0 20 0.9 0 0 0
"""

#: Elements without text of the page. Browsers read the first kind to its end tag or the page's end, whatever stands there.
_RAW = "script|style|title|textarea|iframe"
_OTHER = "noscript|template|select|svg|math|object|canvas|button"
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_INSIDE = r"[^<]++|<(?!/?\2\b)"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_RAW}|{_OTHER})\b{_ATTRIBUTES}(?<=/)>|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # One of the second kind may hold others of its name. Without an end tag of its own it is only a tag.
    rf"|<({_OTHER})\b[^>]*>(?:{_INSIDE}|<\2\b[^>]*>(?:{_INSIDE})*+</\2\s*>)*+</\2\s*>"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CONTAINERS = set("div section nav aside header footer form main article ul ol dl table figure details dialog menu fieldset".split())
_BLOCKS = _CONTAINERS | set(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre blockquote address hr body html head legend summary figcaption option".split()
)
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
#: Words in a class, id or role that name boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo comment comments reply replies respond disqus cookie cookies "
    "consent notice alert popup modal newsletter subscribe signup menu nav navbar navigation breadcrumb breadcrumbs sidebar widget "
    "footer masthead share sharing social related recommended pagination pager login search complementary contentinfo".split()
)
#: Class words that name the main text. Beside them, compounds such as ``right-sidebar`` tell of the layout.
_TEXT_NAMES = {"content", "main", "article", "post", "entry"}


@dataclass
class Block:
    text: str
    words: int
    links: float
    marked: bool
    article: bool
    #: Containers named as boilerplate around the block's article, the article included.
    around: int


def _named_boilerplate(attributes: str) -> bool:
    words = {w for x in _ATTRIBUTE.findall(attributes) for w in "".join(x).lower().split()}
    names = words if words & _TEXT_NAMES else {part for w in words for part in re.split(r"[^a-z]+", w)}
    return bool(names & _BOILERPLATE_NAMES)


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order. Scripts, styles, comments and form fields hold no text.

    A boilerplate tag marks all blocks inside, and so does a name inside an article. Names around
    an article mark it only if more of them stand there than around the page's longest article block:
    those may describe the page's layout, further ones a list of comments or of other articles.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, boilerplate by its tag, boilerplate by its names
    linked, in_link, own = 0, False, False

    def close() -> None:
        nonlocal linked, own
        words = html.unescape("".join(parts)).split()
        if words:
            tags = [t for t, _, _ in open_tags]
            article = next((len(tags) - tags[::-1].index(t) for t in ("article", "main") if t in tags), 0)
            blocks.append(Block(
                " ".join(words), len(words), min(1.0, linked / len(words)),
                own or any(m for _, m, _ in open_tags) or any(n for _, _, n in open_tags[article:]),
                article > 0, sum(n for _, _, n in open_tags[:article]),
            ))
        parts.clear()
        linked, own = 0, False

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(html.unescape(text).split()) if in_link else 0

    at = 0
    for m in _TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m[4] or "").lower()
        if name == "a":
            in_link = not m[3]
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            close()
            if m[3]:
                in_link = False
                if any(t == name for t, _, _ in open_tags):
                    while open_tags.pop()[0] != name:
                        pass
            else:
                named, marked = bool(m[5]) and _named_boilerplate(m[5]), name in _BOILERPLATE_TAGS
                if name == "header":  # an article's own header holds its title
                    marked |= not any(t == "article" for t, _, _ in open_tags)
                if name in _CONTAINERS:
                    open_tags.append((name, marked, named))
                else:
                    own = marked or named
    add(page[at:])
    close()
    longest = max((b for b in blocks if b.article and not b.marked), key=lambda b: b.words, default=None)
    for b in blocks:
        b.marked |= longest is not None and b.around > longest.around
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row of ``FEATURES`` for each block of one page."""
    own = np.array([[b.words, b.links] for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([[b.marked, b.article] for b in blocks], dtype=float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], place])


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree by Gini impurity: (feature, threshold, tree at most, tree above) or a label."""
    share = labels.mean()
    if share in (0, 1):
        return bool(share)
    best = (np.inf, 0, 0.0)
    for k in range(rows.shape[1]):
        values = np.unique(rows[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, k] <= cut
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (labels[low], labels[~low]))
            best = min(best, (impurity, k, float(cut)))
    impurity, k, cut = best
    if impurity == np.inf:  # equal rows with different labels
        return bool(share >= 0.5)
    low = rows[:, k] <= cut
    return k, cut, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def classify(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's label for each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    k, cut, below, above = tree
    low, out = rows[:, k] <= cut, np.zeros(len(rows), dtype=bool)
    out[low], out[~low] = classify(below, rows[low]), classify(above, rows[~low])
    return out


@lru_cache(maxsize=4)
def block_tree(table: str = LABELLED_BLOCKS) -> tuple | bool:
    """The tree for a table of labelled blocks."""
    rows = np.array([line.split() for line in table.split("\n") if line.strip()], dtype=float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def main_text(page: str | None, table: str = LABELLED_BLOCKS) -> str:
    """The page's main text, a line per block; empty if there is none."""
    blocks = text_blocks(page or "")
    kept = classify(block_tree(table), block_features(blocks))
    return "\n".join(b.text for b, k in zip(blocks, kept.tolist(), strict=True) if k)


def extract_main_text(
    pages: DataFrame, table: str = LABELLED_BLOCKS, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """(page_id, url, text, n_chars) for every row.

    A null or empty html has an empty text. Null ids and URLs stay null, equal rows get equal
    texts, an empty table gives an empty table, and other columns are ignored.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [main_text(page, table) for page in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    rows = pages.select(F.col(id_column).cast("bigint"), F.col(url_column).cast("string"), F.col(html_column).cast("string"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
