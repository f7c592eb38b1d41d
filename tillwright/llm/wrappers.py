"""Induce a wrapper from the pages of one host and use it to extract their articles.

Pages are aligned by simple tree matching (Yang, 1991) and incrementally merged into one tree, as
in partial tree alignment (Zhai and Liu, WWW 2005).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence

from tillwright.llm.html_trees import Node

# Minimum share of a slot's pages, or of its text, that repeated text must cover to be boilerplate.
DOMINANT_SHARE = 0.8
# Minimum share of the variable text among siblings for the headline's container to be selected.
HEADLINE_AREA_SHARE = 0.2
SHORT_FIELD_CHARS = 40

_NUMBER_NEXT_TO_WORD = re.compile(r"(?<=[^\W\d] )\d+|(?<!\d)\d+(?= [^\W\d])")


class Slot:
    """A node in the wrapper tree, with statistics on the page content aligned to it."""

    def __init__(self, label: tuple):
        self.label = label
        self.children: list[Slot] = []
        self.stories: set[Hashable] = set()
        self.stories_by_text: dict[str, set[Hashable]] = defaultdict(set)
        self.chars = self.link_chars = 0
        self.repeats = self.constant = False
        self.varying_chars = 0.0

    def is_template(self, leaf: Node) -> bool:
        """Return whether a text node in this slot is navigation or recurring site boilerplate."""
        if leaf.link_chars >= len(leaf.text) / 2 and self.link_chars >= self.chars / 2:
            return True
        count = len(self.stories_by_text[_strip_template_numbers(leaf.text)])
        return (
            count >= 2
            if self.constant
            else count >= max(3, DOMINANT_SHARE * len(self.stories))
        )


def match_trees(slot: Slot, shape: tuple) -> tuple[int, dict[int, tuple[Slot, dict]]]:
    """Find the maximum matching that preserves labels, parents and order (simple tree matching).

    Returns the match count and a map from each matched child index of `shape` to its slot and
    subtree alignment.
    """
    label, child_shapes = shape
    if slot.label != label:
        return 0, {}
    scores = [[0] * (len(child_shapes) + 1) for _ in range(len(slot.children) + 1)]
    child_alignments = {}
    for i, child in reversed(list(enumerate(slot.children))):
        for j in reversed(range(len(child_shapes))):
            size, alignment = match_trees(child, child_shapes[j])
            scores[i][j] = max(
                scores[i + 1][j], scores[i][j + 1], scores[i + 1][j + 1] + size
            )
            if size and scores[i][j] == scores[i + 1][j + 1] + size:
                child_alignments[i, j] = alignment

    alignment, i, j = {}, 0, 0
    while scores[i][j]:
        if (i, j) in child_alignments:
            alignment[j] = (slot.children[i], child_alignments[i, j])
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
    return scores[0][0] + 1, alignment


class Wrapper:
    """A template tree built by merging pages, given as (title, body) pairs.

    Pages with the same title count as a single article (story), so that duplicates of an article
    are not mistaken for boilerplate.
    """

    def __init__(self, pages: Sequence[tuple[str, Node]]):
        self._slots: dict[Node, Slot] = {}
        root, alignments = Slot(pages[0][1].label), {}
        titles_vary = len({title for title, _ in pages}) > 1
        for title, body in pages:
            if body.shape not in alignments:
                alignments[body.shape] = _extend_wrapper(
                    root, body.shape, match_trees(root, body.shape)[1]
                )
            story_key = (
                title
                if titles_vary
                else tuple(node.text for node in _iter_content_nodes(body))
            )
            self._record(body, root, alignments[body.shape], story_key)

        for slot in set(self._slots.values()):
            text_stats = [
                (len(text), len(stories))
                for text, stories in slot.stories_by_text.items()
            ]
            repeated_chars = sum(
                chars * count for chars, count in text_stats if count > 1
            )
            slot.constant = repeated_chars >= DOMINANT_SHARE * sum(
                chars * count for chars, count in text_stats
            )
        for _, body in pages:
            self._weigh(body)

    def article(self, title: str, body: Node) -> list[str]:
        """Extract the article's text blocks from one of the wrapper's pages, in document order."""
        headline_path = self._headline_trail(title, body)
        blocks = [
            leaf
            for area in self._areas(body, headline_path)
            for leaf in self._content(area, headline_path)
        ]
        selected = {*blocks, *(headline_path[-1].walk() if headline_path else ())}
        return [node.text for node in body.walk() if node.text and node in selected]

    def _record(
        self, node: Node, slot: Slot, alignment: dict, story_key: Hashable
    ) -> None:
        self._slots[node] = slot
        slot.stories.add(story_key)
        if node.text:
            slot.stories_by_text[_strip_template_numbers(node.text)].add(story_key)
            slot.chars += len(node.text)
            slot.link_chars += node.link_chars
            return
        label_counts = (
            Counter(child.label for child in node.children)
            if len(node.children) > 1
            else {}
        )
        for index, group in enumerate(node.groups):
            child_slot, child_alignment = alignment[index]
            child_slot.repeats |= label_counts.get(child_slot.label, 0) > 1
            for child in group:
                self._record(child, child_slot, child_alignment, story_key)

    def _weigh(self, node: Node) -> int:
        """Add the node's variable text length to its slot's per-article mean.

        Returns the number of characters that count towards the parent.
        """
        slot = self._slots[node]
        if node.text:
            chars = 0 if slot.is_template(node) else len(node.text)
        else:
            chars = sum(map(self._weigh, node.children))
        slot.varying_chars += chars / len(slot.stories)
        return 0 if node.furniture or self._is_post(node) else chars

    def _weight(self, nodes: Sequence[Node]) -> float:
        return sum(
            slot.varying_chars for slot in dict.fromkeys(map(self._slots.get, nodes))
        )

    def _headline_trail(self, title: str, body: Node) -> list[Node]:
        """Return the path from the body to the headline, or an empty list if there is none."""
        candidates = []
        for path in _iter_heading_paths([body]):
            leaf = next(node for node in path[-1].walk() if node.text)
            text_variants = self._slots[leaf].stories_by_text
            tags = {node.tag for node in path}
            in_boilerplate = any(node.furniture for node in path) and not tags & {
                "article",
                "main",
            }
            is_site_name = (
                len(text_variants) == 1 and len(self._slots[leaf].stories) > 1
            )
            is_banner = (
                len(text_variants) == 1
                and in_boilerplate
                and not self._wraps_article(path)
            )
            if (
                not is_site_name
                and not is_banner
                and ("h1" in tags or leaf.text in title)
            ):
                candidates.append(
                    ((leaf.text in title, "h1" in tags, not in_boilerplate), path)
                )
        return max(candidates, key=lambda candidate: candidate[0], default=(None, []))[
            1
        ]

    def _wraps_article(self, path: Sequence[Node]) -> bool:
        """Return whether a boilerplate element around a heading, such as a form, holds the article.

        It does if, excluding the heading, it has more variable text than the rest of the page.
        """
        innermost = next(node for node in reversed(path) if node.furniture)
        return self._weight([innermost]) - self._weight(path[-1:]) > self._weight(
            path[:1]
        )

    def _parts(self, node: Node, headline_path: Sequence[Node]) -> list[Node]:
        """Return the children that may belong to the article."""

        def is_candidate(child: Node) -> bool:
            if child in headline_path:
                return not child.furniture or self._wraps_article(headline_path)
            if child.furniture:
                return not headline_path and self._is_misnamed(child, node)
            return not self._is_post(child) and not self._is_box(child, node)

        return list(filter(is_candidate, node.children))

    def _is_misnamed(self, node: Node, parent: Node) -> bool:
        """Return whether a container named e.g. "with-sidebar" is its parent's only content."""
        return parent.tag == "body" and node.is_area() and not self._weight([parent])

    def _is_box(self, node: Node, parent: Node) -> bool:
        """Return whether the node is a callout with a fixed caption among article paragraphs."""
        if node.tag not in ("div", "section") or not node.is_area():
            return False
        caption = next(leaf for leaf in node.walk() if leaf.text)
        if not (
            self._slots[caption].constant and self._slots[caption].is_template(caption)
        ):
            return False
        return (
            self._weight([group[0] for group in parent.groups if group[0].tag == "p"])
            > 0
        )

    def _is_post(self, node: Node) -> bool:
        """Return whether the node is a repeated record with a short first field, like a comment."""
        if node.tag not in ("article", "div", "li") or not self._slots[node].repeats:
            return False
        if len(node.groups) < 2 or len(node.children) > 4:
            return False
        first_field = node.children[0]
        is_short = (
            sum(len(leaf.text) for leaf in first_field.walk()) <= SHORT_FIELD_CHARS
        )
        is_nested_list = node.children[-1].tag in ("ol", "ul")
        return (
            is_short
            and first_field.tag not in ("h1", "h2", "h3", "p")
            and not is_nested_list
        )

    def _areas(self, node: Node, headline_path: Sequence[Node]) -> list[Node]:
        """Descend into the slots with the most variable text while they form a single container."""
        candidates = self._parts(node, headline_path)
        if (
            not candidates
            or node.tag == "article"
            or (len(headline_path) > 2 and node is headline_path[-2])
        ):
            return self._up_to_body(candidates)
        main = max(candidates, key=lambda child: self._weight([child]))
        for child in candidates:
            body_weight = self._weight([child]) - self._weight(headline_path[-1:])
            if (
                child in headline_path
                and body_weight >= HEADLINE_AREA_SHARE * self._weight(candidates)
            ):
                main = child
        tag, name, _ = main.label
        matching_nodes = [
            child
            for child in candidates
            if self._slots[child] is self._slots[main]
            or (child.label == main.label and (name or tag == "section"))
        ]
        if main.is_area() and (len(matching_nodes) == 1 or main in headline_path):
            paragraphs = [
                child for child in candidates if child.tag == "p" and node.tag != "body"
            ]
            return (
                candidates
                if self._weight(paragraphs)
                else self._areas(main, headline_path)
            )
        return (
            matching_nodes
            if tag == "td" or (tag == "div" and node.tag == "body")
            else candidates
        )

    def _up_to_body(self, nodes: list[Node]) -> list[Node]:
        """If the article body is a container, drop later divs and sections with other labels."""
        min_weight = HEADLINE_AREA_SHARE * self._weight(nodes)
        body = next(
            (node for node in nodes if self._weight([node]) >= min_weight), None
        )
        if (
            body is None
            or not body.is_area()
            or not self._slots[body.children[-1]].repeats
        ):
            return nodes
        tail = set(nodes[nodes.index(body) :])
        return [
            node
            for node in nodes
            if node not in tail
            or node.tag not in ("div", "section")
            or node.label == body.label
        ]

    def _content(self, node: Node, headline_path: Sequence[Node]) -> Iterator[Node]:
        if node.text and not self._slots[node].is_template(node):
            yield node
        for child in self._parts(node, headline_path):
            yield from self._content(child, headline_path)


def _extend_wrapper(slot: Slot, shape: tuple, alignment: dict) -> dict:
    """Complete the alignment by inserting a slot for each unmatched node after its left sibling."""
    insert_index = 0
    for index, child_shape in enumerate(shape[1]):
        if index not in alignment:
            alignment[index] = (Slot(child_shape[0]), {})
            slot.children.insert(insert_index, alignment[index][0])
        child_slot, child_alignment = alignment[index]
        insert_index = slot.children.index(child_slot, insert_index) + 1
        _extend_wrapper(child_slot, child_shape, child_alignment)
    return alignment


def _strip_template_numbers(text: str) -> str:
    """Normalize templated numbers in short text, e.g. "3 comments" becomes "0 comments"."""
    return (
        _NUMBER_NEXT_TO_WORD.sub("0", text) if len(text) <= SHORT_FIELD_CHARS else text
    )


def _iter_content_nodes(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        if not child.furniture:
            yield from _iter_content_nodes(child)


def _iter_heading_paths(path: list[Node]) -> Iterator[list[Node]]:
    for child in path[-1].children:
        if child.tag in ("h1", "h2"):
            yield [*path, child]
        elif child.children:
            yield from _iter_heading_paths([*path, child])
