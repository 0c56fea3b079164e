"""HTML parsing into flat tables of DOM nodes in document order, with text as leaf nodes."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

# Bit flags for node traits derived from tag names and attribute tokens. The FURNITURE flags mark boilerplate.
(
    TEXT,
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING,
    PARAGRAPH,
    LIST,
    TABLE,
    CONTENT_TOKEN,
    FURNITURE_TOKEN,
) = (1 << bit for bit in range(10))
TRAIT_BITS = 10

_TAG_TRAITS = {
    tag: trait
    for trait, tags in {
        ARTICLE: "article main",
        FURNITURE: "aside button dialog footer form label menu nav",
        HEADER: "header",
        HEADING: "h1 h2 h3 h4 h5 h6",
        PARAGRAPH: "blockquote figcaption p pre",
        LIST: "dd dl dt li ol ul",
        TABLE: "caption table tbody td tfoot th thead tr",
        0: "address center details div fieldset figure hgroup legend section summary",
    }.items()
    for tag in tags.split()
}
_TOKEN_TRAITS = {
    token: trait
    for trait, tokens in {
        CONTENT_TOKEN: "article body content entry main post prose story text",
        FURNITURE_TOKEN: """ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs comment comments
            complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr login
            masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
            reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""",
        HEADER: "head header",
    }.items()
    for token in tokens.split()
}
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "iframe noscript object script select style svg template textarea title".split()
)
_OPTIONAL_TAGS = frozenset(["html", "head", "body"])

# Open elements that a start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {cell: {"td", "th"} for cell in ("td", "th")}

# Class names such as has-sidebar or tag-social describe the page or its topic rather than the element.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-\S*")
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Page:
    """A DOM tree flattened in preorder. Node 0 is the root, and ``stop`` holds each subtree's exclusive end index."""

    parent: list[int] = field(default_factory=lambda: [0])
    stop: list[int] = field(default_factory=lambda: [1])
    traits: list[int] = field(default_factory=lambda: [0])
    link_chars: list[int] = field(default_factory=lambda: [0])
    tags: list[int] = field(default_factory=lambda: [0])
    # Maps each leaf node to the index of its rendered block and its text fragments.
    leaves: dict[int, tuple[int, list[str]]] = field(default_factory=dict)

    def text(self, keep_mask: list[bool]) -> str:
        """Return the text of the selected leaves, one block per line, with whitespace collapsed and trimmed."""
        selected_leaves = (
            leaf for node, leaf in self.leaves.items() if keep_mask[node]
        )
        blocks = (
            "".join(part for _, parts in group for part in parts)
            for _, group in groupby(selected_leaves, lambda leaf: leaf[0])
        )
        return "\n".join(" ".join(block.split()) for block in blocks)


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, tolerating malformed markup. Plain inline elements do not create nodes."""
    parser = _Parser()
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<!_"))
    parser.close()
    return parser.page


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_level: int
    is_unseen: bool


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_OpenElement("", 0, 0, False)]
        self._levels: defaultdict[str, list[int]] = defaultdict(list, {"": [0]})
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _OPTIONAL_TAGS:
            self._block += tag == "hr"
            if tag == "br":
                self.handle_data(" ")
            return
        is_block = tag in _TAG_TRAITS
        if is_block and tag not in ("button", "label"):
            self._block += 1
            while (enclosing_block := self._open[self._open[-1].block_level]).tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(enclosing_block.block_level)

        parent = self._open[-1]
        traits, is_hidden = _attribute_traits(attrs)
        node = (
            self._add(_TAG_TRAITS.get(tag, 0) | traits)
            if is_block or traits & FURNITURE_TOKEN
            else parent.node
        )
        self.page.tags[node] += 1
        block_level = len(self._open) if is_block else parent.block_level
        self._levels[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                node,
                block_level,
                parent.is_unseen or is_hidden or tag in _HIDDEN_TAGS,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        is_block = tag in _TAG_TRAITS
        self._block += is_block and tag not in ("button", "label")
        # An inline end tag does not close block elements that were opened inside it.
        boundary_level = (
            0 if is_block or tag in _HIDDEN_TAGS else self._open[-1].block_level
        )
        if (levels := self._levels[tag]) and levels[-1] > boundary_level:
            self._close_from(levels[-1])

    def handle_data(self, data: str) -> None:
        page, parent = self.page, self._open[-1]
        if parent.is_unseen:
            return
        node = next(reversed(page.leaves), None)
        in_same_block = node is not None and page.leaves[node][0] == self._block
        if data.strip():
            if not (in_same_block and page.parent[node] == parent.node):
                node = self._add(TEXT)
                page.leaves[node] = (self._block, [])
            if self._levels["a"]:
                page.link_chars[node] += len(data)
        elif not in_same_block:
            return
        page.leaves[node][1].append(data)

    def close(self) -> None:
        super().close()
        self._close_from(0)

    def _add(self, traits: int) -> int:
        page = self.page
        page.parent.append(self._open[-1].node)
        page.stop.append(len(page.parent))
        page.traits.append(traits)
        page.link_chars.append(0)
        page.tags.append(0)
        return len(page.parent) - 1

    def _close_from(self, level: int) -> None:
        for element in self._open[level:]:
            self.page.stop[element.node] = len(self.page.parent)
            self._levels[element.tag].pop()
        del self._open[level:]


def _attribute_traits(attrs: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the trait flags inferred from an element's attributes, and whether the element is hidden."""
    traits, is_hidden = 0, False
    for name, value in attrs:
        if name in _NAMING_ATTRIBUTES and value:
            for token in _TOKEN_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", value)):
                traits |= _TOKEN_TRAITS.get(token.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return traits, is_hidden
