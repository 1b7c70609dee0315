"""Parse possibly malformed HTML into text fragments and the element subtrees that contain them."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)

# Void elements, plus document-level wrappers whose tags are often omitted.
_NO_SUBTREE_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Maps a start tag to the siblings it implicitly closes and the containers that limit that scope.
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ("table",)),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Matches a comment, an element with non-rendered content, a tag, or a declaration. Each may be
# truncated by the end of the input, so no match attempt fails after a long scan.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:(?<=--)>|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Python rejects integers with thousands of digits, and no valid code point is that long.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


class Subtree(NamedTuple):
    """An element spanning `pieces[first:end]`, with `chars` characters (`link_chars` in links).

    `digest` hashes its tags and words. Attributes are excluded because they often vary by page.
    """

    tag: str
    attributes: str
    first: int
    end: int
    digest: int
    chars: int
    link_chars: int
    has_headline: bool


class Page:
    """A parsed page, with text `pieces` in document order and non-empty `subtrees` in post-order.

    Concatenating `pieces` gives all visible text, with whitespace at every block boundary.
    """

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.subtrees: list[Subtree] = []
        self._open: list[tuple] = []
        self._contents: list[list[str]] = [[]]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [-1])
        self._block_depths = [-1]
        self._chars = self._link_chars = self._headlines = 0

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self.pieces.append(text)
        if normalised_text := " ".join(text.split()):
            self._contents[-1].append(normalised_text)
            self._chars += len(normalised_text)
            if self._depths["a"][-1] >= 0:
                self._link_chars += len(normalised_text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _NO_SUBTREE_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            if tag in ("br", "hr"):
                self.pieces.append(" ")
            return
        if tag in _IMPLICIT_CLOSE_RULES:
            siblings, containers = _IMPLICIT_CLOSE_RULES[tag]
            sibling_depth = self._deepest(siblings)
            if sibling_depth >= 0 and sibling_depth > self._deepest(containers):
                self._close_from(sibling_depth)
        if tag in BLOCK_TAGS:
            self._end("p")
            self._block_depths.append(len(self._open))
        self._depths[tag].append(len(self._open))
        counts = self._chars, self._link_chars, self._headlines
        self._open.append((tag, attributes, len(self.pieces), *counts))
        self._contents.append([tag])
        self._headlines += tag in ("h1", "main")

    def _end(self, tag: str) -> None:
        """Close the element and its open descendants. Inline end tags never close a block."""
        depth = self._depths[tag][-1]
        if tag in BLOCK_TAGS:
            self.pieces.append(" ")
        if depth >= 0 and (tag in BLOCK_TAGS or depth > self._block_depths[-1]):
            self._close_from(depth)

    def _deepest(self, tags: tuple[str, ...]) -> int:
        return max([self._depths[tag][-1] for tag in tags])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            (
                tag,
                attributes,
                start,
                chars_before,
                link_chars_before,
                headlines_before,
            ) = self._open.pop()
            contents = self._contents.pop()
            self._depths[tag].pop()
            if self._chars > chars_before:
                digest = xxh3_64_intdigest("\n".join(contents).encode()) >> 1
                self._contents[-1].append(str(digest))
                sizes = self._chars - chars_before, self._link_chars - link_chars_before
                element = tag, attributes, start, len(self.pieces)
                self.subtrees.append(
                    Subtree(
                        *element, digest, *sizes, self._headlines > headlines_before
                    )
                )
            if tag in BLOCK_TAGS:
                self._block_depths.pop()
                self.pieces.append(" ")
