"""The main text of web pages, found by tag-path ratios.

Text that plays the same part in a page stands under the same path of tags from the root: the
paragraphs of an article share one, the entries of a menu another. For every path the page's text
and its punctuation are added up and divided by the path's number of blocks. Both ratios are
smoothed over neighbouring paths, so a short line gains from the paragraphs around it, and fused into
one score; paths above a threshold that follows from the page's own spread hold the content, together
with the headings over them. Lists of bare links never do.

What a page says about its parts comes first. Menus, headers, footers, sidebars, notices, adverts,
forms and comments are known by their tags, roles and class names and have no score. If a page
marks an article or its main part, all that is left of it is content.

Defined results: a null or empty page, and one without content, gives an empty text; unclosed and
wrongly nested tags close where browsers close them; a script or comment that never ends reaches to
the end of the page. White space includes the non-breaking kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A path counts as content if its score reaches this many standard deviations of the page's scores.
THRESHOLD = 1.0
# A path with this share of its text in links, and no punctuation, is a list of links.
LINK_SHARE = 0.9

# Elements that hold no running text, and what is inside them isn't markup either.
HIDDEN_TAGS = frozenset("script style title textarea template iframe noembed noframes xmp svg math".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; they neither begin a block nor belong to a path.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output progress q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var html head body".split())
# Parts of a page that aren't its content: by tag, by role and by word in a class name or id.
OTHER_TAGS = frozenset("nav footer aside dialog noscript".split())
# Sites also put these around a whole article, which then counts all the same.
WRAPPING_TAGS = frozenset("form header button select fieldset menu".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments disqus replies "
    "respond related recommended recommendations share sharing social newsletter subscribe cookie cookies consent gdpr "
    "popup modal breadcrumb breadcrumbs pagination".split())
WRAPPING_WORDS = frozenset(
    "nav navbar navigation menu sidebar footer header masthead topbar toolbar widget widgets banner notice notices alert "
    "overlay login signup search skip".split())
MAIN_TAGS = frozenset(["article", "main"])
MAIN_WORDS = frozenset(["articlebody", "main"])  # of itemprop and role

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING = re.compile(r"h[1-6]\.")
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？…]")
# Which open elements a start tag closes, and how far up it looks for them.
_CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}


@dataclass
class Element:
    """An open element: its path, whether it lies in other parts of the page (``wrapped`` if an
    article inside it counts all the same), and whether it belongs to the page's main part."""

    name: str
    path: tuple[str, ...] = ()
    other: bool = False
    wrapped: bool = False
    main: bool = False
    opened: dict[tuple[str, str], Element] = field(default_factory=dict)

    def open(self, name: str, attributes: str) -> Element:
        """The element that a start tag opens below this one; like ones share a path and all else."""
        known = self.opened.get((name, attributes))
        if not known:
            known = self.opened[name, attributes] = _open(self, name, attributes)
        return known


@dataclass
class Block:
    """Text between two block boundaries."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _open(parent: Element, name: str, attributes: str) -> Element:
    """The element that a start tag opens below ``parent``."""
    values = {}
    for key, *value in _ATTRIBUTE.findall(attributes) if attributes else ():
        values.setdefault(key.lower(), "".join(value))
    label = f"{values.get('class', '')} {values.get('id', '')}"
    words = {w.lower() for w in _WORD.findall(label)}
    role = values.get("role", "").lower()
    is_main = name in MAIN_TAGS or role in MAIN_WORDS or values.get("itemprop", "").lower() in MAIN_WORDS
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(" ", "").lower()
    other = parent.other or hidden or name in OTHER_TAGS or role in OTHER_ROLES or bool(words & OTHER_WORDS)
    titled = name == "header" and parent.main  # the heading of an article, not of the page
    wrapped = (parent.wrapped and not is_main) or (name in WRAPPING_TAGS and not titled) or bool(words & WRAPPING_WORDS and not is_main)
    return Element(name, (*parent.path, f"{name}.{label.strip()}"), other, wrapped, parent.main or is_main)


def _close(stack: list[Element], names: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
    """Close the nearest open element of these names and all inside it, if it is not further up than
    one of ``within``."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].name in names:
            del stack[i:]
            return
        if stack[i].name in within:
            return


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page, in order."""
    stack = [Element("")]
    blocks = [Block(stack[0])]
    at, links, look = 0, 0, 0

    def add(text: str) -> None:
        text = unescape(text)
        blocks[-1].parts.append(text)
        if links:
            blocks[-1].linked += len(text)

    while (start := html.find("<", look)) >= 0:
        tag = _TAG.match(html, start)
        if not tag:  # a sign in the text
            look = start + 1
            continue
        if start > at:
            add(html[at:start])
        at = look = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in HIDDEN_TAGS:
            if not tag["end"] and not tag["attributes"].endswith("/"):
                end = re.compile(rf"</{name}[^>]*>", re.I).search(html, at)
                at = look = end.end() if end else len(html)
        elif name == "a":
            links = 0 if tag["end"] else 1
        elif name == "br":
            blocks[-1].parts.append(" ")
        elif name not in INLINE_TAGS:
            if tag["end"]:
                _close(stack, (name,))
            elif name not in VOID_TAGS:
                if stack[-1].name == "p":
                    stack.pop()
                if name in _CLOSES:
                    _close(stack, *_CLOSES[name])
                stack.append(stack[-1].open(name, tag["attributes"]))
            blocks.append(Block(stack[-1]))
    add(html[at:])
    return [b for b in blocks if b.parts]


def _smooth(values: np.ndarray) -> np.ndarray:
    """Each value with half its weight left to its two neighbours."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def content_paths(blocks: list[tuple[Block, str]]) -> set[tuple[str, ...]]:
    """Paths of which the text is the page's content, by their fused and smoothed ratios."""
    totals: dict[tuple[str, ...], np.ndarray] = {}
    for block, text in blocks:
        sums = totals.setdefault(block.element.path, np.zeros(4))
        sums += len(text), len(_PUNCTUATION.findall(text)), 1, min(block.linked, len(text))
    length, marks, count, linked = np.array(list(totals.values())).T
    chosen = (linked < LINK_SHARE * length) | (marks > 0)
    if not any(block.element.main for block, _ in blocks):
        score = _smooth((length - linked) / count) * _smooth(marks / count)
        chosen &= score >= min(THRESHOLD * score.std(), score.max())
        paths = list(totals)
        for i in reversed(range(len(paths) - 1)):  # a heading goes with the text it stands over
            if _HEADING.match(paths[i][-1] if paths[i] else ""):
                chosen[i] = chosen[i + 1]
    return {path for path, keep in zip(totals, chosen, strict=True) if keep}


def main_text(html: str | None) -> str:
    """The text of a page's content, one line per block."""
    found = [(block, text) for block in page_blocks(html or "") if (text := block.text())]
    candidates = [(b, t) for b, t in found if not b.element.other and not b.element.wrapped]
    candidates = [(b, t) for b, t in candidates if b.element.main] or candidates
    if not candidates:
        return ""
    paths = content_paths(candidates)
    return "\n".join(text for block, text in candidates if block.element.path in paths)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text in column ``text`` in place of ``html``. Columns keep their order."""
    kept = [c for c in pages.columns if c not in (html, text)]
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], schema.names)

    return pages.select(html, *kept).mapInArrow(run, schema)


def main_text_report(pages: DataFrame) -> DataFrame:
    """Main text and its length for every page."""
    return extract_main_text(pages.select("page_id", "url", "html")).selectExpr(
        "page_id", "url", "text", "CAST(char_length(text) AS BIGINT) AS n_chars")
