"""Parse possibly malformed HTML into a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
MAX_DEPTH = 100

# Layout containers, and all block-level elements (those that start a new block of text).
LAYOUT_TAGS = frozenset(
    "article body center div form main section table tbody td tr".split()
)
BLOCK_TAGS = LAYOUT_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup legend li menu nav ol p pre summary tfoot th thead ul".split()
)
# Void elements (no end tag), inline formatting elements, and elements that contain no prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
STYLE_TAGS = frozenset("b big em font i s small strong u".split())
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags and class/id/role keywords that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply search share sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar".split()
)

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"\b[a-zA-Z]*\d+[a-zA-Z][a-zA-Z\d]*")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node:
    """A block element with `children`, or a leaf with inline `text`.

    `label` holds the tag, the first class or id, and the boilerplate flag (`furniture`). `groups`
    holds the children grouped by structure. `shape` is a structural signature built from the label
    and the group shapes, so pages that differ only in text and list lengths have the same shape.
    """

    def __init__(self, tag: str, name: str = "", is_boilerplate: bool = False):
        self.tag = tag
        self.label = (tag, name, is_boilerplate)
        self.furniture = is_boilerplate
        self.children: list[Node] = []
        self.groups: list[list[Node]] = []
        self.shape: tuple = (self.label, ())
        self.text, self.link_chars = "", 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def is_area(self) -> bool:
        """Return whether this is a layout container with at least one child element."""
        return self.tag in LAYOUT_TAGS and any(
            child.tag != TEXT_TAG for child in self.children
        )

    def close(self) -> None:
        """Drop empty children, group the rest by shape, and compute this node's shape."""
        self.children = [
            child for child in self.children if child.text or child.children
        ]
        children_by_shape: dict[tuple, list[Node]] = {}
        shape_groups = [
            children_by_shape.setdefault(child.shape, []) for child in self.children
        ]
        for child, shape_group in zip(self.children, shape_groups, strict=True):
            shape_group.append(child)
        for child, shape_group in zip(self.children, shape_groups, strict=True):
            # Two containers with the same shape are more likely page columns than list items.
            if len(shape_group) == 2 and child.is_area():
                self.groups.append([child])
            elif child is shape_group[0]:
                self.groups.append(shape_group)
        self.shape = (self.label, tuple(group[0].shape for group in self.groups))


def parse_page(html: str) -> tuple[str, Node]:
    """Return a page's title and body tree. Elements beyond `MAX_DEPTH` are flattened to text."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    return " ".join("".join(builder.title).split()), builder.body


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    depth: int
    block_tag: str
    unread: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title: list[str] = []
        self.body = Node("body")
        self._stack = [_OpenElement("body", self.body, 0, "body", False, False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_run()
        elif tag == "br":
            self._run.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or tag in STYLE_TAGS or tag in ("html", "head", "body"):
            return
        name, is_boilerplate, is_hidden = _parse_attributes(dict(attrs))
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
            self._end_run()
        _, node, depth, block_tag, skip_text, in_link = self._stack[-1]
        is_boilerplate = is_boilerplate or tag in BOILERPLATE_TAGS
        if tag in BLOCK_TAGS and depth < MAX_DEPTH:
            node.children.append(node := Node(tag, name, is_boilerplate))
            depth += 1
        else:
            is_hidden = is_hidden or is_boilerplate
        skip_text = skip_text or is_hidden or tag in SKIPPED_TAGS
        in_link = in_link or (tag == "a" and any(key == "href" for key, _ in attrs))
        block_tag = tag if tag in BLOCK_TAGS else block_tag
        self._stack.append(
            _OpenElement(tag, node, depth, block_tag, skip_text, in_link)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if current.tag == "title" and not self._open_tags["svg"]:
            self.title.append(data)
        elif not current.unread:
            self._run.append(data)
            self._link_chars += len(data.strip()) if current.linked else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat `<![...>` as a comment, as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while len(self._stack) > 1:
            self._pop()
        self._end_run()
        self.body.close()

    def _close_implied(self, tag: str) -> None:
        if self._stack[-1].block_tag == "p":
            self.handle_endtag("p")
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            open_tags = (entry.tag for entry in reversed(self._stack))
            nearest = next(
                name
                for name in open_tags
                if name in tags_to_close or name in scope_tags
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)

    def _pop(self) -> str:
        if self._stack[-1].tag in BLOCK_TAGS:
            self._end_run()
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        if element.node is not self._stack[-1].node:
            element.node.close()
        return element.tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            leaf = Node(TEXT_TAG)
            leaf.text, leaf.link_chars = text, min(self._link_chars, len(text))
            self._stack[-1].node.children.append(leaf)
        self._run, self._link_chars, self._after_break = [], 0, False


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[str, bool, bool]:
    """Return `(name, is_boilerplate, is_hidden)` from an element's attributes."""
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role")))).split()
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
    if not names:
        return "", False, is_hidden
    words = _WORD.findall(_GENERATED_NAME.sub("", " ".join(names)))
    is_boilerplate = not BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
    return _NUMERIC_SUFFIX.sub("", names[0]), is_boilerplate, is_hidden
