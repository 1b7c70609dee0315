"""Separate main content from boilerplate using the markup of a single page."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from roadtally.llm.html_blocks import BLOCK_TAGS, Page, Subtree

# Block elements that group other blocks, as opposed to paragraphs and headings.
CONTAINER_TAGS = frozenset(
    "article aside center div dl footer form header main menu nav ol section table td tr ul".split()
)

# Tags and class, id or role keywords that identify an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer
    gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination paywall
    popup promo recommended related replies reply respond share sharing sidebar sidenav signup
    social sponsor sponsored subscribe toolbar topbar topnav trending widget""".split()
)

# Exact class names and ids that identify the article container on sites without article tags.
_ARTICLE_NAMES = frozenset(
    "article content entry hentry main main-content post story".split()
)

# Classes such as `has-sidebar` or `tag-cookies` describe a feature or topic, not the element's role.
_MODIFIER_CLASS_PREFIX = re.compile(
    "(?:category|has|layout|no|tag|with|without)[-_]", re.IGNORECASE
)

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )(?:comments?|replies|responses)|comments \(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_MAX_COMMENTS_HEADING_LENGTH = 30


class Selection:
    """A subset of a page's text fragments. All fragments are selected by default."""

    def __init__(self, page: Page, mask: list[bool] | None = None):
        self.page = page
        self._chosen = [True] * len(page.pieces) if mask is None else mask
        lengths = (
            len(fragment.strip()) * keep
            for fragment, keep in zip(page.pieces, self._chosen)
        )
        self._chars_before = list(accumulate(lengths, initial=0))
        self.chars = self._chars_before[-1]

    def inside(self, subtrees: list[Subtree]) -> Selection:
        """Return the selected fragments that are inside any of the subtrees."""
        mask_depths = zip(self._chosen, self._depths(subtrees))
        return Selection(self.page, [keep and depth > 0 for keep, depth in mask_depths])

    def without(self, subtrees: list[Subtree]) -> Selection:
        """Return the selected fragments that are outside all of the subtrees."""
        if not subtrees:
            return self
        mask_depths = zip(self._chosen, self._depths(subtrees))
        return Selection(
            self.page, [keep and depth == 0 for keep, depth in mask_depths]
        )

    def chars_in(self, subtree: Subtree) -> int:
        """Count the selected characters inside the subtree."""
        return self._chars_before[subtree.end] - self.chars_before(subtree)

    def chars_before(self, subtree: Subtree) -> int:
        """Count the selected characters that precede the subtree."""
        return self._chars_before[subtree.first]

    def mostly_in(self, subtrees: Iterable[Subtree]) -> Subtree | None:
        """Return the first subtree containing over half of the selected characters, if any."""
        return next((s for s in subtrees if 2 * self.chars_in(s) > self.chars), None)

    def text(self) -> str:
        """Return the selected text, collapsing whitespace and block boundaries to single spaces."""
        fragments = zip(self.page.pieces, self._chosen)
        return " ".join(
            "".join(
                fragment for fragment, keep in fragments if keep or fragment == " "
            ).split()
        )

    def _depths(self, subtrees: list[Subtree]) -> Iterable[int]:
        deltas = [0] * (len(self._chosen) + 1)
        for subtree in subtrees:
            deltas[subtree.first] += 1
            deltas[subtree.end] -= 1
        return accumulate(deltas)


class Layout(NamedTuple):
    """The candidate main content, and whether the markup explicitly identifies it as such."""

    body: Selection
    is_marked: bool


def detect_layout(page: Page) -> Layout:
    """Exclude boilerplate and narrow the selection to the article if the markup identifies one.

    Candidates are tried in order of confidence: an article with a headline, a main element, other
    articles that are longer than teasers, then an element with an article-like class or id that
    contains the headline and most of the text.
    """
    full_page = Selection(page)
    boilerplate, headers, link_lists, semantic_elements, named_containers = (
        [],
        [],
        [],
        [],
        [],
    )
    for subtree in page.subtrees:
        names, words, is_hidden = _parse_attributes(subtree.attributes)
        is_marked = subtree.tag in ("article", "main") or "role=main" in names
        is_wrapper = subtree.has_headline and (
            is_marked or 2 * subtree.chars > full_page.chars
        )
        is_boilerplate = (
            subtree.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        if is_hidden or (is_boilerplate and not is_wrapper):
            boilerplate.append(subtree)
        elif is_marked:
            semantic_elements.append(subtree)
        elif not is_wrapper and (subtree.tag == "header" or "header" in words):
            headers.append(subtree)
        elif subtree.has_headline:
            if subtree.tag in CONTAINER_TAGS and not _ARTICLE_NAMES.isdisjoint(names):
                named_containers.append(subtree)
        elif subtree.tag in BLOCK_TAGS and 5 * subtree.link_chars > 4 * subtree.chars:
            link_lists.append(subtree)

    content = full_page.without(boilerplate + _find_comment_sections(full_page))
    semantic_elements = [
        subtree for subtree in semantic_elements if content.chars_in(subtree)
    ]
    with_headline = [subtree for subtree in semantic_elements if subtree.has_headline]
    if with_headline:
        return Layout(
            content.inside(
                [s for s in with_headline if s.tag == "article"] or with_headline
            ),
            True,
        )
    if 3 * (articles := content.inside(semantic_elements)).chars > content.chars:
        return Layout(articles, True)
    if container := content.without(link_lists).mostly_in(named_containers):
        return Layout(content.inside([container]).without(link_lists), False)
    return Layout(content.without(headers + link_lists), False)


def _find_comment_sections(full_page: Selection) -> list[Subtree]:
    """Return the elements that start with a heading such as "3 comments"."""
    page = full_page.page
    heading_offsets = {
        full_page.chars_before(s)
        for s in page.subtrees
        if s.tag in _SUBHEADINGS
        and s.chars <= _MAX_COMMENTS_HEADING_LENGTH
        and _COMMENTS_HEADING.fullmatch(
            " ".join("".join(page.pieces[s.first : s.end]).split())
        )
    }
    if not heading_offsets:
        return []
    return [
        s
        for s in page.subtrees
        if full_page.chars_before(s) in heading_offsets and not s.has_headline
    ]


def _parse_attributes(attributes: str) -> tuple[set[str], set[str], bool]:
    """Return an element's names (classes, id, `role=<role>`), their words, and a hidden flag."""
    names, words, is_hidden = set(), set(), False
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute, value = attribute.lower(), value.strip("\"'")
        if attribute in ("class", "id", "role"):
            tokens = [
                name for name in value.split() if not _MODIFIER_CLASS_PREFIX.match(name)
            ]
            names.update(
                ("role=" if attribute == "role" else "") + name.lower()
                for name in tokens
            )
            words.update(
                w.lower().rstrip("0123456789")
                for w in _NAME_WORD.findall(" ".join(tokens))
            )
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE.search(value)
        ):
            is_hidden = True
    return names, words, is_hidden
