"""Parse a web page into a sequence of leaf blocks, each with the markup flags of its enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not rendered as text.
BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol p pre section summary table "
    "td th tr ul"
).split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "canvas iframe noscript object script select style svg template textarea title".split()
)

# Keywords in class, id and role attributes, grouped by the kind of element they usually indicate.
HINTS = {
    ".menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toolbar",
    ".header": "banner header masthead topbar",
    ".footer": "contentinfo copyright foot footer legal",
    ".sidebar": "aside complementary recommended related share sharing side sidebar social widget",
    ".notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup signup subscribe",
    ".advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    ".comments": "comment comments discussion replies reply respond",
    ".hidden": "hidden",
    ".content": "article content entry main post story",
}

MARKUP_FLAGS = {name: 1 << bit for bit, name in enumerate([*BLOCK_TAGS, *HINTS])}

_HINT_FLAG_BY_WORD = {
    word: MARKUP_FLAGS[hint] for hint, words in HINTS.items() for word in words.split()
}

# Maps an element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}


def markup_mask(names: str) -> int:
    """Return the bitmask for a space-separated list of tags and hints."""
    return sum(MARKUP_FLAGS[name] for name in names.split())


class Block(NamedTuple):
    """A text block. ``path`` has the flags of all enclosing elements; ``tag`` has only the innermost block element's."""

    text: str
    path: int
    tag: int
    link_share: float


@lru_cache(maxsize=4096)
def _parse_hint_flags(names: str) -> int:
    # Ignore classes such as "has-sidebar", which describe adjacent content rather than the element itself.
    filtered_names = re.sub(r"\b(?:has|with|no|tag|category)[-_]\S+", "", names)
    return sum(
        {
            _HINT_FLAG_BY_WORD.get(word.lower(), 0)
            for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", filtered_names)
        }
    )


class _Element(NamedTuple):
    name: str
    path: int
    block: str
    shown: bool


class _BlockParser(HTMLParser):
    """Collects text blocks while tracking open elements, implicitly closing those that are commonly left unclosed."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, "body", True)]
        self._open = Counter()
        self._text, self._linked = [], 0

    def end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                element = self._stack[-1]
                self.blocks.append(
                    Block(
                        text,
                        element.path,
                        MARKUP_FLAGS[element.block],
                        min(1.0, self._linked / len(text)),
                    )
                )
            self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        hint_flags = 0
        for name, value in attrs:
            if (
                name in ("class", "id", "role")
                and value
                and tag not in ("html", "body")
            ):
                hint_flags |= _parse_hint_flags(value)
            elif (
                name == "hidden"
                or name == "style"
                and re.search(r"display\s*:\s*none", value or "")
            ):
                hint_flags |= MARKUP_FLAGS[".hidden"]
        if tag in MARKUP_FLAGS and self._stack[-1].shown:
            self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
                self.handle_endtag(self._stack[-1].block)
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        parent = self._stack[-1]
        if tag in MARKUP_FLAGS:
            # Reset the flags at <main>: its ancestors say nothing about its content.
            inherited_flags = 0 if tag == "main" else parent.path
            self._stack.append(
                _Element(
                    tag,
                    inherited_flags | MARKUP_FLAGS[tag] | hint_flags,
                    tag,
                    parent.shown,
                )
            )
        else:
            is_visible = (
                parent.shown
                and tag not in NON_RENDERED_TAGS
                and not hint_flags & (MARKUP_FLAGS[".hidden"] | MARKUP_FLAGS[".advert"])
            )
            self._stack.append(_Element(tag, parent.path, parent.block, is_visible))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if (closed_tag := self._stack[-1].name) in MARKUP_FLAGS and self._stack[
                -1
            ].shown:
                self.end_block()
            self._open[self._stack.pop().name] -= 1

    def handle_data(self, data: str) -> None:
        if self._stack[-1].shown:
            self._text.append(data)
            self._linked += len(data.strip()) if self._open["a"] else 0


def read_blocks(html: str | None) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but some versions of the standard library parser fail on it.
    parser.feed((html or "").replace("<![", "<!"))
    parser.close()
    parser.end_block()
    return parser.blocks
