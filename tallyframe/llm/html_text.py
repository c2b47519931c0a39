"""Main text of web pages by tag-path ratios.

Text of the same kind lies under the same path of tags. For each path the
length and punctuation of its text are added up and set against its number of
nodes; smoothed along the page, both ratios together tell the article's paths
from the rest. Names such as "sidebar" on an element count against the paths
through it, but much text outweighs them.
"""

from __future__ import annotations

import html
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
NOT_ARTICLE = frozenset(
    "button datalist dialog footer head header iframe menu nav noscript object option select svg template".split()
)
#: Those that a main or article element ends, should their end tag be missing.
BEFORE_ARTICLE = frozenset(("footer", "header", "menu", "nav"))
#: Elements that can stand in the head; any other one ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Side parts that may surround a whole page, when the page is a form or an end tag is missing.
SIDE_TAGS = frozenset(("aside", "form"))
#: Words in class, id or role that hint at such parts.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies disclaimer "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related "
    "share sharing sidebar sponsor sponsored subscribe toolbar widget".split()
)
#: Words that hint at what readers wrote, which can be longer than the article.
READER_WORDS = frozenset("comment comments replies reply respond".split())
#: Open elements that a start tag ends, and the elements beyond which it does not look.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Elements that hold a whole page or article, whatever their class says.
WHOLE = frozenset(("html", "body", "main", "article"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Weight of a path's neighbours when ratios are smoothed, and the share of the mean that content reaches.
NEIGHBOUR, CONTENT_SHARE = 0.25, 0.5
#: What is left of a path's score for each hint on it; a side tag is two hints and a reader word three.
SIDE_SCORE = 0.1

_MARKUP = regex.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^<>]*+>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^<>]*+>",
    regex.I | regex.S,
)
_NAMES = regex.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.I)
_PUNCTUATION = regex.compile(r"[.,;:!?]")


class Element(NamedTuple):
    """An open element: whether its text is left out, how many hints it gives at a side part, and its number."""

    tag: str
    dropped: bool
    side: int
    number: int


class Block(NamedTuple):
    """A block of text with its path of block tags.

    ``sides`` counts the hints at a side part around all of its text, and ``holder``
    is the number of the innermost article or main element, if any.
    """

    path: tuple[str, ...]
    sides: int
    holder: int | None
    text: str


def _open(tags: list[Element], tag: str, attributes: str, number: int) -> None:
    """Note a start tag, after ending the elements that it ends."""
    if tags and tags[-1].tag == "head" and tag not in IN_HEAD:
        tags.pop()
    if tag in ("article", "main"):
        for k, element in enumerate(tags):
            if element.tag in BEFORE_ARTICLE:
                del tags[k:]
                break
    if tag in BLOCKS:
        ended, limits = ENDS.get(tag, (frozenset(), frozenset()))
        for k in range(len(tags) - 1, -1, -1):
            if tags[k].tag in limits:
                break
            if tags[k].tag == "p" or tags[k].tag in ended:
                del tags[k:]
                break
    if tag not in VOID:
        side = 2 * (tag in SIDE_TAGS)
        if attributes and tag not in WHOLE:
            names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
            words = regex.split(r"[^a-z]+", names)
            side += not SIDE_WORDS.isdisjoint(words)
            side += 3 * (not READER_WORDS.isdisjoint(words))
        title = tag == "header" and any(element.tag in ("article", "main") for element in tags)
        tags.append(Element(tag, tag in NOT_ARTICLE and not title, side, number))


def _close(tags: list[Element], tag: str) -> None:
    for k in range(len(tags) - 1, -1, -1):
        if tags[k].tag == tag:
            del tags[k:]
            break


def text_blocks(page: str) -> Iterator[Block]:
    """Blocks of text in page order.

    Markup, scripts, styles and elements that are never part of an article are
    left out; character references are decoded and white space is one space.
    """
    tags: list[Element] = []
    parts: list[str] = []
    sides: list[int] = []
    at = 0
    for mark in [*_MARKUP.finditer(page), None]:
        if not any(element.dropped for element in tags):
            part = page[at : mark.start() if mark else len(page)]
            parts.append(part)
            if part and not part.isspace():
                sides.append(sum(element.side for element in tags))
        tag = (mark[3] or "").lower() if mark else ""
        if tag == "br":
            parts.append(" ")
        if parts and (mark is None or tag in BLOCKS):
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                path = tuple(element.tag for element in tags if element.tag in BLOCKS)
                holders = [element.number for element in tags if element.tag in ("article", "main")]
                yield Block(path, min(sides), holders[-1] if holders else None, text)
            parts, sides = [], []
        if mark is None:
            return
        at = mark.end()
        if tag and mark[2]:
            _close(tags, tag)
        elif tag:
            _open(tags, tag, mark[4], at)


def content_paths(blocks: list[Block]) -> set[tuple[tuple[str, ...], int]]:
    """Paths, with their number of side elements, whose ratios mark content.

    The text-to-node and punctuation-to-node ratios are smoothed and fused, and
    lowered for each side element. Content reaches a share of the mean score, taken
    among the blocks with equally many side elements where it is highest: a long
    list of comments does not lower it, and a wrapper around everything does not matter.
    """
    sums: dict[tuple[tuple[str, ...], int], np.ndarray] = defaultdict(lambda: np.zeros(3))
    for path, sides, _, text in blocks:
        sums[path, sides] += (len(text), len(_PUNCTUATION.findall(text)), 1)
    ratios = np.array([sums[b.path, b.sides][:2] / sums[b.path, b.sides][2] for b in blocks])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (1 - 2 * NEIGHBOUR) * ratios + NEIGHBOUR * (padded[:-2] + padded[2:])
    sides = np.array([b.sides for b in blocks])
    fused = smooth[:, 0] * (1 + smooth[:, 1]) * SIDE_SCORE**sides
    least = CONTENT_SHARE * max(fused[sides == k].mean() for k in set(sides.tolist()))
    return {(b.path, b.sides) for b, score in zip(blocks, fused) if score >= least}


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by line breaks.

    Blocks on content paths count wherever they are. Around them, the other
    blocks of the same ``article`` or ``main`` element count too, unless they lie
    in a side part of it; outside such elements only headings do. A null or empty
    page, or one without text, gives an empty string.
    """
    blocks = list(text_blocks(page or ""))
    if not blocks:
        return ""
    chosen = content_paths(blocks)
    sides: dict[int | None, int] = {}
    for block in blocks:
        if (block.path, block.sides) in chosen:
            sides[block.holder] = min(block.sides, sides.get(block.holder, block.sides))

    def counts(block: Block) -> bool:
        if (block.path, block.sides) in chosen:
            return True
        around = block.holder is not None or (block.path and block.path[-1] in HEADINGS)
        return bool(around) and block.sides <= sides.get(block.holder, -1)

    return "\n".join(block.text for block in blocks if counts(block))


def article_text(page: Column) -> Column:
    """Main text of a column of html pages; never null."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None).astype(object)

    return extracted(page)
