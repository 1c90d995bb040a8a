"""The main text of web pages, from flat text blocks and a decision tree.

A page is cut into blocks at block-level tags.  Each block is described by its
word count and link density, those of its neighbours, and what kind of section
it stands in.  A decision tree, trained on the small labelled pages in
``webtext_examples``, tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.webtext_examples import PAGES

# Quotes count only after an equals sign; elsewhere they are part of a name or value.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""")
# For pages with a quote that never ends: the tag ends at the next ">".
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never shown as text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "select"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr input button".split()
)
SECTIONS = {"nav", "header", "footer", "aside", "form", "article", "main", "section", "div", "ul", "ol", "table", "dialog", "menu", "button"}
ARTICLE_TAGS = {"article", "main"}
SIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "button"}
SIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promotion related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = {"comment", "comments", "disqus"}
# How firmly a section is set apart from its surroundings.  A form or a name
# such as "has-sidebar" may also belong to a wrapper of the whole page.
NOT_APART, FORM, PARTLY_NAMED, SIDE, COMMENTS = range(5)


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    in_article: bool
    aside: bool


class Section:
    """An open or closed section; ``words`` and ``articles`` count what stands in it, ``around`` the articles it stands in."""

    def __init__(self, tag: str, attributes: str, parent: Section | None) -> None:
        self.tag, self.parent = tag, parent
        self.around = parent.around + (parent.tag in ARTICLE_TAGS) if parent else 0
        self.in_article = self.around > 0 or tag in ARTICLE_TAGS
        self.apart = _apart(tag, attributes, self.around > 0)
        self.words, self.articles = 0, int(tag in ARTICLE_TAGS)


def _apart(tag: str, attributes: str, in_article: bool) -> int:
    """How firmly a section's own tag and names set it apart."""
    if tag in ARTICLE_TAGS:
        return NOT_APART
    found = FORM if tag == "form" else SIDE if tag in SIDE_TAGS or (tag == "header" and not in_article) else NOT_APART
    for groups in NAMED.findall(attributes):
        for name in "".join(groups).split():
            parts = {part.lower() for part in NAME_PARTS.findall(name)}
            # A header inside an article holds its headline.
            side = parts & SIDE_NAMES or (parts & {"header"} if not in_article else set())
            if side:
                found = max(found, COMMENTS if side & COMMENT_NAMES else SIDE if side == parts else PARTLY_NAMED)
    return found


def _set_apart(sections: list[Section], words: int) -> dict[Section | None, bool]:
    """Whether the text of each section is set apart, by itself or by what is around it.

    A form or a partly matching name does not set apart what holds most of the
    page's ``words`` and has no article beside it.  An article in a side section counts
    as article, unless it is a reader comment or, like a teaser, stands beside
    an article outside such sections.
    """
    for section in reversed(sections):
        if section.parent:
            section.parent.words += section.words
            section.parent.articles += section.articles
    articles = sum(section.articles for section in sections if not section.parent)
    for section in sections:
        if section.apart in (FORM, PARTLY_NAMED) and 2 * section.words > words and section.articles + section.around == articles:
            section.apart = NOT_APART

    def inherited(least_clear: int) -> dict[Section | None, int]:
        levels: dict[Section | None, int] = {None: NOT_APART}
        for section in sections:
            above = levels[section.parent]
            if section.tag == "main" or (section.tag == "article" and above <= least_clear):
                above = NOT_APART
            levels[section] = max(above, section.apart)
        return levels

    levels = inherited(FORM)
    if articles and all(levels[section] for section in sections if section.tag in ARTICLE_TAGS):
        levels = inherited(SIDE)
    return {section: level > NOT_APART for section, level in levels.items()}


@lru_cache(maxsize=len(HIDDEN))
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)


def markup(page: str) -> Iterator[tuple[str, str, str, str]]:
    """(text, slash, tag name, attributes) for each tag with the text before it, and the text after the last one.

    Comments, declarations and the content of hidden elements are left out.
    The time is linear in the page, whatever is left open in it.
    """
    last, tags = page.rfind(">") + 1, TAG
    at = found = 0  # text is pending from ``at``; the search goes on from ``found``
    while 0 <= (start := page.find("<", found)) < last:
        if page.startswith(("<!", "<?"), start):
            yield page[at:start], "", "", ""
            closed = page.find("-->", start + 4) + 2 if page.startswith("<!--", start) else page.find(">", start)
            at = found = closed + 1 if closed > start else len(page)
            continue
        match = None
        if page[start + 1 : start + 2].isalpha() or page.startswith("/", start + 1):
            match = tags.match(page, start, last)
            if not match and tags is TAG and LOOSE_TAG.match(page, start, last):
                tags = LOOSE_TAG
                continue
        if not match:
            found = start + 1
            continue
        slash, tag, attributes = match.groups()
        yield page[at:start], slash, tag.lower(), attributes
        at = found = match.end()
        # Only drawings may close themselves; "/" after a script's address belongs to it.
        if tag.lower() in HIDDEN and not slash and not (tag.lower() == "svg" and attributes.endswith("/")):
            end = _end_of(tag.lower()).search(page, at)
            at = found = end.start() if end else len(page)
    yield page[at:], "", "", ""


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, with white space collapsed and character references decoded."""
    blocks: list[tuple[str, int, float, Section | None]] = []
    sections: list[Section] = []
    inner: Section | None = None
    pieces: list[str] = []
    linked: list[str] = []
    opened_tags: Counter[str] = Counter()
    in_link = False

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            pieces.append(text)
            if in_link:
                linked.append(text)

    def end_block() -> None:
        words = "".join(pieces).split()
        if words:
            share = len("".join(linked).split()) / len(words)
            blocks.append((" ".join(words), len(words), min(share, 1.0), inner))
            if inner:
                inner.words += len(words)
        pieces.clear()
        linked.clear()

    for text, closing, tag, attributes in markup(page):
        add(text)
        if not tag or tag in HIDDEN:
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br":
            pieces.append(" ")
        elif tag not in INLINE or tag in SECTIONS:
            end_block()
        if tag in SECTIONS:
            if not closing:
                inner = Section(tag, attributes, inner)
                sections.append(inner)
                opened_tags[tag] += 1
            elif opened_tags[tag]:
                # All sections inside the closed one end with it.
                while inner.tag != tag:
                    opened_tags[inner.tag] -= 1
                    inner = inner.parent
                opened_tags[tag] -= 1
                inner = inner.parent
    end_block()
    apart = _set_apart(sections, sum(words for _, words, _, _ in blocks))
    return [Block(text, words, share, bool(within and within.in_article), apart[within]) for text, words, share, within in blocks]


def block_features(blocks: list[Block]) -> np.ndarray:
    """Per block: set apart, in an article, words and link density of itself, the one before and the one after."""
    own = np.array([(b.words, b.link_density) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    places = np.array([(b.aside, b.in_article) for b in blocks], float).reshape(-1, 2)
    return np.hstack([places, own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:]])


class Split(NamedTuple):
    """Rows with ``feature`` up to ``limit`` go left; a leaf is a plain bool."""

    feature: int
    limit: float
    left: Split | bool
    right: Split | bool


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 5) -> Split | bool:
    """A decision tree that lowers the Gini impurity most at each split; equal gains prefer the first feature."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = (2 * share * (1 - share) * len(labels) - 1e-9, None, None)
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            left = features[:, feature] <= limit
            impurity = sum(2 * part.mean() * (1 - part.mean()) * len(part) for part in (labels[left], labels[~left]))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, limit)
    _, feature, limit = best
    if feature is None:
        return bool(share >= 0.5)
    left = features[:, feature] <= limit
    return Split(feature, float(limit), grow_tree(features[left], labels[left], depth - 1), grow_tree(features[~left], labels[~left], depth - 1))


def decide(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    """True for rows that the tree takes for article text."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    left = features[:, tree.feature] <= tree.limit
    return np.where(left, decide(tree.left, features), decide(tree.right, features))


@lru_cache(maxsize=1)
def trained_tree() -> Split | bool:
    """The tree for the labelled example pages."""
    features = np.vstack([block_features(text_blocks(page)) for page, _ in PAGES])
    return grow_tree(features, np.array([label == "+" for _, labels in PAGES for label in labels]))


def main_text(page: str | None) -> str:
    """The article text of a page, one line per block; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    keep = decide(trained_tree(), block_features(blocks))
    return "\n".join([block.text for block, kept in zip(blocks, keep) if kept])


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, in place of ``html_column``.

    A null or empty page has an empty text.  Other columns and repeated rows
    stay as they are; a column that was called ``text`` before is replaced.
    """
    others = [F.col(f"`{name}`") for name in pages.columns if name not in (html_column, "text")]
    source = pages.select(*others, F.col(html_column).alias("text"))
    last = len(others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(last).to_pylist()], batch.schema.field(last).type)
            yield batch.set_column(last, "text", texts)

    return source.mapInArrow(run, source.schema)
