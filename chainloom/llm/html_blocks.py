"""Parse HTML, including malformed markup, into blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

# Standard HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_CONTAINER_TAGS = frozenset("article body div main td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_WRAPPER_TAGS = _CONTAINER_TAGS | {"form", "section", "table"}
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "tr"},
}
# ARIA landmark roles and class/id keywords that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply search"
    " share sidebar social sponsor sponsored subscribe widget".split()
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TextBlock(NamedTuple):
    """The text between two block-level tags, with features derived from the markup.

    `path` is a hash of the enclosing tags. `article` is the id of the nearest enclosing article
    element, or 0 if there is none. `area` identifies the nearest container and is shared by sibling
    containers that have the same class or that act as paragraphs by containing text directly.
    `is_furniture` flags boilerplate.
    """

    text: str
    path: int
    area: int
    article: int
    in_main: bool
    is_furniture: bool
    is_headline: bool
    is_link: bool


@dataclass(slots=True)
class _Element:
    tag: str
    parent: _Element | None
    path: int = 0
    container: int = 0
    area: int = 0
    inner_area: int = 0
    article: int = 0
    in_main: bool = False
    is_invisible: bool = False
    is_furniture: bool = False
    holds_main: bool = False
    holds_headline: bool = False
    characters: int = 0


def parse_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed.

    Each `article` or `main` element starts with an empty block, so it appears even without text.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but HTMLParser may reject them.
    parser.feed(html.replace("<![", "<! ["))
    return parser.blocks()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._elements = [_Element("", None)]
        self._open = self._elements[:]
        self._open_tags = Counter()
        self._open_blocks = self._elements[:]
        self._pieces = []
        self._linked = 0
        self._found = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
        if is_block and not self._open[-1].is_invisible:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        outer_tag = self._open_blocks[-1].tag
        if is_block and (
            outer_tag == "p" or tag in _IMPLICITLY_CLOSED_TAGS.get(outer_tag, ())
        ):
            if self._open[-1].is_invisible == self._open_blocks[-1].is_invisible:
                self.handle_endtag(outer_tag)
        element = self._new_element(tag, dict(attrs), is_block)
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
        if (tag == "article" or element.holds_main) and not element.is_invisible:
            self._found.append(("", element, False))

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._open[-1].is_invisible:
            self._end_block()
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                if not element.is_invisible:
                    self._end_block()
                self._open_blocks.pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_invisible:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def blocks(self) -> list[TextBlock]:
        """Finish parsing and return the text blocks.

        An element that wraps the main content is not boilerplate, whatever its tag or attributes.
        """
        self.close()
        self._end_block()
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.characters += element.characters
            element.parent.holds_main |= element.holds_main
            element.parent.holds_headline |= element.holds_headline
        for element in descendants:
            has_most_text = (
                element.holds_headline and 2 * element.characters > root.characters
            )
            is_wrapper = element.holds_main or (
                has_most_text and element.tag in _WRAPPER_TAGS
            )
            element.is_furniture &= not is_wrapper
            element.is_furniture |= element.parent.is_furniture
        return [
            TextBlock(
                text=text,
                path=element.path,
                area=element.area,
                article=element.article,
                in_main=element.in_main,
                is_furniture=element.is_furniture,
                is_headline=element.tag == "h1",
                is_link=is_link,
            )
            for text, element, is_link in self._found
        ]

    def _new_element(
        self, tag: str, attrs: dict[str, str | None], is_block: bool
    ) -> _Element:
        parent = self._open[-1]
        element_id = len(self._elements)
        is_container = tag in _CONTAINER_TAGS
        is_main = tag == "main" or attrs.get("role") == "main"
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style") or ""
        )
        area = inner_area = parent.inner_area
        if is_container:
            area = crc32(f"{parent.container} {tag} {attrs.get('class')}".encode())
            inner_area = area if attrs.get("class") else element_id
        return _Element(
            tag,
            parent,
            path=crc32(tag.encode(), parent.path) if is_block else parent.path,
            container=element_id if is_container else parent.container,
            area=area,
            inner_area=inner_area,
            article=element_id if tag == "article" else parent.article,
            in_main=parent.in_main or is_main,
            is_invisible=parent.is_invisible
            or tag in _INVISIBLE_TAGS
            or bool(is_hidden),
            is_furniture=is_block
            and _is_boilerplate(tag, attrs, in_article=bool(parent.article)),
            holds_main=is_main,
            holds_headline=tag == "h1",
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open_blocks[-1]
            element.characters += len(text)
            self._found.append((text, element, 2 * self._linked > len(text)))
        self._pieces, self._linked = [], 0


def _is_boilerplate(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Return whether the tag or its attributes indicate boilerplate.

    A header inside an article is exempt because it contains the headline.
    """
    if tag in ("html", "body"):
        return False
    names = (
        " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        if attrs
        else ""
    )
    words = {tag, *map(str.lower, _NAME_PART_PATTERN.findall(names))}
    is_page_header = "header" in words and not in_article
    return (
        is_page_header
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
