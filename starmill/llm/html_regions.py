"""Identify a page's article and boilerplate regions using markup and layout heuristics."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate

from starmill.llm.html_blocks import Element, Page

# Region labels, ordered from most likely boilerplate to most likely content.
BOILERPLATE, OUTSIDE, UNMARKED, ARTICLE = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright dialog discussion disqus foot footer gdpr header login masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo recommended related replies"
    " reply respond responses search share sharing side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget widgets".split()
)
# Tags and keywords that indicate the article: specific markers first, then generic containers.
_ARTICLE_MARKERS = (
    frozenset("article articlebody entry post story".split()),
    frozenset("main content".split()),
)
# Names containing these words, such as "has-sidebar", are modifiers and don't count as markers.
_QUALIFIERS = frozenset("category has no tag with without".split())

_NAMES = re.compile(
    r"""(?<!\S)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\W+true", re.I
)


def _names(element: Element) -> set[str]:
    """Return the tag and the class, id, role and itemprop words, plus ``hidden`` if not visible."""
    names = {element.tag}
    if element.attributes and element.tag != "body":
        for name in " ".join(_NAMES.findall(element.attributes)).split():
            words = {word.lower() for word in _NAME_WORDS.findall(name)}
            if words.isdisjoint(_QUALIFIERS):
                names |= words - {"hidden"}
        attribute_tokens = (
            _QUOTED.sub("", element.attributes).replace("=", " ").lower().split()
        )
        if "hidden" in attribute_tokens or _HIDDEN.search(element.attributes):
            names.add("hidden")
    return names


def _count_enclosing_elements(num_blocks: int, elements: list[Element]) -> list[int]:
    """Count how many of ``elements`` contain each block."""
    deltas = [0] * (num_blocks + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.stop] -= 1
    return list(accumulate(deltas[:-1]))


class Regions:
    """The markup-based ``region`` of each block and the ``densest`` element by non-link text."""

    def __init__(self, page: Page):
        self._page = page
        self._names = {element: _names(element) for element in page.elements}
        self._titles = [
            0,
            *accumulate(block.element.tag == "h1" for block in page.blocks),
        ]
        text_lengths = [
            len(block.text) * (1 - block.link_share) for block in page.blocks
        ]

        exclusions = _count_enclosing_elements(
            len(text_lengths), self._boilerplate([0, *accumulate(text_lengths)])
        )
        text_lengths = [
            0 if excluded else n for excluded, n in zip(exclusions, text_lengths)
        ]
        articles = self._articles([0, *accumulate(text_lengths)])
        self.region = []
        for block, excluded, in_article in zip(
            page.blocks,
            exclusions,
            _count_enclosing_elements(len(text_lengths), articles),
        ):
            fallback = OUTSIDE if articles and block.element.tag != "h1" else UNMARKED
            self.region.append(
                BOILERPLATE if excluded else ARTICLE if in_article else fallback
            )
        self.densest = self._densest(text_lengths)

    def _has_title(self, element: Element) -> bool:
        return self._titles[element.stop] > self._titles[element.first]

    def _boilerplate(self, cum_lengths: list[float]) -> list[Element]:
        """Return elements marked as boilerplate, excluding content wrappers and article headers."""
        boilerplate, in_article = [], {None: False}
        for element, names in self._names.items():
            is_article = "main" in names or not names.isdisjoint(_ARTICLE_MARKERS[0])
            in_article[element] = in_article[element.parent] or is_article
            markers = names & _BOILERPLATE_NAMES
            if element.tag in _BOILERPLATE_TAGS or "hidden" in names:
                boilerplate.append(element)
            elif markers == {"header"} and (
                in_article[element.parent] or names & _ARTICLE_MARKERS[0]
            ):
                continue
            elif markers or element.tag == "form":
                text_share = (
                    cum_lengths[element.stop] - cum_lengths[element.first]
                ) / (cum_lengths[-1] or 1)
                if (
                    "header" in markers
                    or text_share <= 0.5
                    or not self._has_title(element)
                ):
                    boilerplate.append(element)
        return boilerplate

    def _articles(self, cum_lengths: list[float]) -> list[Element]:
        """Return the most specific marker set's matches that cover the title or over 20% of text."""
        for markers in _ARTICLE_MARKERS:
            text_lengths = {
                element: cum_lengths[element.stop] - cum_lengths[element.first]
                for element, names in self._names.items()
                if not names.isdisjoint(markers)
            }
            has_title = any(
                length and self._has_title(e) for e, length in text_lengths.items()
            )
            if has_title or 5 * sum(text_lengths.values()) > cum_lengths[-1]:
                return list(text_lengths)
        return []

    def _densest(self, text_lengths: list[float]) -> Element:
        """Return the element with the highest text score.

        Each block adds its length to its element's parent and half of it to the grandparent.
        The score of an ``h1``'s parent is tripled.
        """
        scores = defaultdict(float)
        for block, length in zip(self._page.blocks, text_lengths):
            parent = block.element.parent or block.element
            scores[parent] += length
            scores[parent.parent or parent] += length / 2
        for parent in {
            element.parent for element in self._page.elements if element.tag == "h1"
        }:
            scores[parent] *= 3
        return max(scores, key=scores.get, default=self._page.elements[0])
