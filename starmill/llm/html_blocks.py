"""Parse a web page into text blocks and track their positions in the element tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements that start a new block. All other tags are inline and don't split the text.
_BLOCK_TAGS = frozenset(
    "address article aside audio blockquote body button canvas caption center dd details dialog"
    " div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li"
    " main menu nav object ol p pre section select summary table tbody td tfoot th thead tr ul"
    " video".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = dict(
    li="li", dd="dd dt", dt="dd dt", td="td th", th="td th", tr="td th tr"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unseen>script|style|title|noscript|template|textarea|iframe|svg)(?=[\s/>])
        {_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unseen)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks in the index range ``[first, stop)``."""

    tag: str
    attributes: str
    parent: Element | None
    depth: int
    first: int
    stop: int = 0


@dataclass
class Block:
    """A run of text. ``distance`` is its tree distance from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int


class Page:
    """A page's ``blocks`` and ``elements`` in document order. Parsing tolerates malformed HTML."""

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, 0, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._lowest = 0

        parts = _MARKUP.split(markup.removeprefix("\ufeff")) + [None] * 4
        in_link = False
        for text, end, tag, attributes in zip(
            parts[0::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._pieces.append(html.unescape(text))
                if in_link:
                    self._linked += len(self._pieces[-1].strip())
            tag = tag.lower() if tag else ""
            if tag in _BLOCK_TAGS:
                self._end_block()
                if end:
                    in_link = False
                    self._leave(tag)
                else:
                    self._enter(tag, attributes)
            elif tag == "a":
                in_link = not end and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
        self._end_block()
        while self._current:
            self._close()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            depth = self._current.depth
            steps_up = (
                self.blocks[-1].element.depth - self._lowest if self.blocks else 0
            )
            link_share = min(self._linked / len(text), 1)
            distance = steps_up + depth - self._lowest
            self.blocks.append(Block(text, link_share, self._current, distance))
            self._lowest = depth
        self._pieces, self._linked = [], 0

    def _enter(self, tag: str, attributes: str) -> None:
        tags_to_close = ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]
        while self._current.tag in tags_to_close:
            self._close()
        if tag != "hr":
            parent = self._current
            self._current = Element(
                tag, attributes, parent, parent.depth + 1, len(self.blocks)
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _leave(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._close()

    def _close(self) -> None:
        element = self._current
        element.stop = len(self.blocks)
        self._open[element.tag] -= 1
        self._current, self._lowest = element.parent, min(
            self._lowest, element.depth - 1
        )
