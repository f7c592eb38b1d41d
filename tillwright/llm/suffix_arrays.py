"""Find maximal repeats among text segments that share an anchor, using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class LcpInterval(NamedTuple):
    """An LCP interval tree node: sorted strings in [`first`, `stop`) share a `depth`-byte prefix."""

    depth: int
    first: int
    stop: int
    left_diverse: bool


def build_lcp_array(strings: Sequence[bytes]) -> list[int]:
    """Return the longest common prefix (LCP) length, in bytes, of each adjacent pair of strings."""
    width = max(map(len, strings))
    encoded = [
        (int.from_bytes(text.ljust(width, b"\0"), "big"), len(text)) for text in strings
    ]
    return [
        min(width - ((left ^ right).bit_length() + 7) // 8, left_length, right_length)
        for (left, left_length), (right, right_length) in pairwise(encoded)
    ]


def lcp_intervals(
    lcp: Sequence[int], prev_bytes: Sequence[int] = ()
) -> Iterator[LcpInterval]:
    """Traverse the LCP interval tree in post-order using a stack.

    `prev_bytes` holds the byte preceding each string. An interval is left-diverse if its preceding
    bytes are not all equal, that is, if their most recent change comes after its first string.
    """
    stack: list[tuple[int, int]] = []
    last_change = 0
    for stop, depth in enumerate([*lcp, -1], start=1):
        first = stop - 1
        while stack and stack[-1][0] > depth:
            open_depth, first = stack.pop()
            yield LcpInterval(open_depth, first, stop, last_change > first)
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))
        if stop < len(prev_bytes) and prev_bytes[stop] != prev_bytes[stop - 1]:
            last_change = stop


def find_maximal_repeats(
    segments: Sequence[tuple[bytes, int]], min_bytes: int
) -> Iterator[tuple[list[tuple[int, int]], list[LcpInterval]]]:
    """Find maximal repeats that occur at the same offset from the anchor in multiple segments.

    Each segment is a (bytes, anchor offset) pair. Yields slices of the suffix array, as lists of
    (segment index, offset), each with its left-diverse intervals of depth at least `min_bytes`. An
    interval represents one repeat and all its occurrences. A segment's suffixes are yielded in
    offset order.

    The suffix array is sparse. A maximal repeat starts where segments diverge when read backwards
    from their anchors, so only the suffixes at those positions are sorted.
    """
    reversed_prefixes = sorted(
        (text[:anchor_offset][::-1], idx)
        for idx, (text, anchor_offset) in enumerate(segments)
    )
    for common_length, first, stop, _ in lcp_intervals(
        build_lcp_array([text for text, _ in reversed_prefixes])
    ):
        suffixes = []
        for _, idx in reversed_prefixes[first:stop]:
            text, anchor_offset = segments[idx]
            if len(text) - (offset := anchor_offset - common_length) >= min_bytes:
                # At the start of a segment, use a unique sentinel as the preceding byte.
                prev_byte = text[offset - 1] if offset else -1 - idx
                suffixes.append((text[offset:], prev_byte, (idx, offset)))
        if len(suffixes) > 1:
            texts, prev_bytes, positions = zip(*sorted(suffixes), strict=True)
            intervals = lcp_intervals(build_lcp_array(texts), prev_bytes)
            yield list(positions), [
                i for i in intervals if i.left_diverse and i.depth >= min_bytes
            ]
