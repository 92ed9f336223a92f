"""Main text of web pages by the distribution of text over lines.

Markup is stripped into one line per block. Text lengths are summed over a
sliding window of lines; main text starts where the sum surges and ends where it
dives. Lines of page furniture weigh nothing and are never kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from supportlens.llm import rows

WINDOW_LINES = 3
#: The weight of a window that marks a surge.
SURGE_CHARS = 120

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|select)\b(?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav footer aside form button menu dialog head".split())
_ARTICLE = frozenset(["article", "main"])
_LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: Elements that hold a piece of running text each.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre figcaption td th".split())
# A name stands for furniture if it has one of the first words and none but these and the second ones: share-buttons, but not share-price.
_FURNITURE_LABEL = re.compile(
    r"(?<![^\s\"'])(?:(?:{other})[_-]+)*(?:{furniture})(?:[_-]+(?:{furniture}|{other}))*(?![^\s\"'])".format(
        furniture=r"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe"
        r"|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|sharing|social|related|comments?|replies|disqus",
        other=r"site|page|main|global|primary|secondary|top|bottom|left|right|header|inner|outer|wrap|wrapper|container|content|box|bar|area|block"
        r"|section|widget|unit|slot|list|items?|links?|icons?|buttons?|form|signup|thread|user|reader|posts?|articles?|stories|\d+",
    ),
    re.IGNORECASE,
)


class _Line(NamedTuple):
    """The text of one block, its characters outside links, the articles and furniture around it, and the element it stands in.

    Furniture begins with an empty text, articles begin and end with None.
    """

    text: str | None
    own: int
    around: tuple[_Element, ...]
    block: str = ""


class _Element:
    """An article or a piece of furniture, how much text outside links it holds, and whether it has the page's title."""

    __slots__ = ("name", "is_article", "depth", "chars", "has_article", "has_title")

    def __init__(self, name: str):
        self.name, self.is_article = name, name in _ARTICLE
        self.depth, self.chars, self.has_article, self.has_title = 1, 0, self.is_article, False


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in _FURNITURE or name == "header" and not in_article:
        return True
    labels = " ".join(_LABELS.findall(attributes)) if "=" in attributes else ""
    return bool(labels) and name not in ("body", "html") and bool(_FURNITURE_LABEL.search(labels))


def _parsed(page: str) -> list[_Line]:
    """The lines of a page. A paragraph that is one link counts as text."""
    lines: list[_Line] = []
    parts: list[str] = []
    around: tuple[_Element, ...] = ()
    linked = link = links = at = 0
    block = ""

    def end_line() -> None:
        nonlocal linked, links
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            own = len(text) - linked
            if own <= 3 * links:  # what stands between the links of a list
                own = 0
            for element in around:
                element.chars += own
                element.has_title |= block == "h1" and own > 0
            lines.append(_Line(text, len(text) if block == "p" and links == 1 else own, around, block))
        parts.clear()
        linked = links = 0

    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * (link > 0)
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        closes, attributes = bool(tag["close"]), tag["attributes"]
        if name == "br":
            parts.append(" ")
        if name == "a":
            link = 0 if closes else 1
            links += link
        left = around
        if around and not attributes.endswith("/"):
            for i, element in enumerate(around):
                if element.name == name:
                    element.depth += -1 if closes else 1
                    if not element.depth:
                        left = around[:i]
                        break
        starts = not closes and name not in _VOID
        if starts and name not in _ARTICLE:
            starts = (name not in _INLINE or bool(attributes)) and _is_furniture(name, attributes, any(x.is_article for x in around))
        if name in _INLINE and not starts and left is around:
            continue
        end_line()
        if name not in _INLINE:
            block = "" if closes else name
        if len(left) < len(around) and around[len(left)].is_article:
            lines.append(_Line(None, 0, left))
        around = left
        if starts:
            around = (*around, _Element(name))
            if name in _ARTICLE:
                for element in around:
                    element.has_article = True
            lines.append(_Line(None if name in _ARTICLE else "", 0, around))
    parts.append(page[at:])
    end_line()
    return lines


def weighed_lines(page: str) -> list[tuple[str, int, str]]:
    """Each line outside furniture with its weight and element; a piece of furniture leaves an empty line.

    The ends of an article leave a window of empty lines, so that no window reaches across.
    No element is furniture that is or has an article, or that holds most of the
    page's text outside links, nor is a header with the title of a page without articles.
    Lines weigh their characters outside links. In an article with most of that text each weighs enough for a surge.
    """
    lines = _parsed(page)
    most = max(SURGE_CHARS, sum(line.own for line in lines) // 2 + 1)
    elements = {x for line in lines for x in line.around}
    titled = not any(x.is_article for x in elements)
    shown = {x for x in elements if x.has_article or x.chars >= most or titled and x.has_title and x.name == "header"}
    total = sum(line.own for line in lines if shown.issuperset(line.around))
    weighed = []
    for text, own, around, block in lines:
        if text is None:
            weighed += [("", 0, "")] * WINDOW_LINES
        elif not text:
            if around[-1] not in shown and shown.issuperset(around[:-1]):
                weighed.append(("", 0, ""))
        elif shown.issuperset(around):
            article = next((x for x in reversed(around) if x.is_article), None)
            weighed.append((text, SURGE_CHARS + own if article and 2 * article.chars >= total else own, block))
    return weighed


def main_text(page: str, window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> str:
    """The lines between each surge and the dive after it, joined by line breaks.

    Text surges where a window weighs ``surge``. It dives where a window weighs less,
    at a line without weight or one in another kind of element than the text before:
    a short last paragraph still belongs to the text, a short block after it does not.
    """
    lines = weighed_lines(page)
    weights = [weight for _, weight, _ in lines]
    kept, inside, before = [], False, ""
    for i, (text, weight, block) in enumerate(lines):
        strong = sum(weights[i : i + window]) >= surge
        if not inside:
            inside = weight > 0 and strong
        elif not strong and (weight == 0 or block not in _PROSE and block != before):
            inside = False
        if inside and text:
            kept.append(text)
            before = block
    return "\n".join(kept)


def extract_text(pages: DataFrame, keep: Sequence[str] | None = None, page: str = "html") -> DataFrame:
    """doc (the columns ``keep``, default all), text and n_chars of each page; null and empty pages give an empty text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column("text").to_pylist()]
            lengths = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string()), lengths], ["doc", "text", "n_chars"])

    found = rows.with_rows(pages, keep, page)
    return found.mapInArrow(extracted, f"doc {rows.row_type(found)}, text string, n_chars long")
