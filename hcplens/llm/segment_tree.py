"""A segment tree for updating token counts after edits without re-tokenising the whole text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

LEAF_CHARS = 256
# Pre-token boundaries that hold regardless of wider context: whitespace after non-whitespace, and
# punctuation after a letter or digit. Byte-pair merges never cross them, so counts are additive.
PRE_TOKEN_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[,.;:!?/，。、]")

TokenCounter = Callable[[str], int]


class Edit(NamedTuple):
    """Replaces the code points in ``[start, end)`` with ``replacement``."""

    start: int
    end: int
    replacement: str


class Leaf(NamedTuple):
    """Character and token counts for a segment of whole pre-tokens."""

    chars: int
    tokens: int


class Region(NamedTuple):
    """The leaves ``first`` to ``last`` (inclusive), with their character range and edits."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


class SegmentTree:
    """Stores sums of character and token counts over the segments of one text.

    Nodes are stored in heap order: node 1 is the root, node ``n`` has children ``2n`` and
    ``2n + 1``, and the second half of the array holds the leaves. Leaves may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_text(cls, text: str, count: TokenCounter) -> SegmentTree:
        """Build a tree by tokenising all of ``text``."""
        return cls(*_build_sum_trees(_build_leaves(text, LEAF_CHARS, count)))

    @property
    def total_tokens(self) -> int:
        """The token count of the whole text."""
        return self.tokens[1]

    def apply(self, text: str, edits: Sequence[Edit], count: TokenCounter) -> int:
        """Update the tree for sorted, disjoint ``edits`` to ``text``.

        Return the number of characters re-tokenised.
        """
        updates = {}
        for region in self._regions(edits):
            leaf_range = range(region.first, region.last + 1)
            patched_text = patch_text(text, region.edits, region.start, region.end)
            # Let leaves grow to twice the default size before adding more of them.
            size = min(
                max(LEAF_CHARS, -(-len(patched_text) // len(leaf_range))),
                2 * LEAF_CHARS,
            )
            updates[leaf_range] = _build_leaves(patched_text, size, count)

        if all(
            len(leaves) <= len(leaf_range) for leaf_range, leaves in updates.items()
        ):
            for leaf_range, leaves in updates.items():
                for node, leaf in zip(
                    leaf_range, leaves + [Leaf(0, 0)] * len(leaf_range)
                ):
                    self._set(node, leaf)
        else:
            self._regrow(updates)
        return sum(leaf.chars for leaves in updates.values() for leaf in leaves)

    def _regions(self, edits: Sequence[Edit]) -> list[Region]:
        """Find the leaf ranges to re-tokenise.

        A segment boundary remains valid if the characters on both sides are unchanged.
        """
        regions = []
        for edit in edits:
            first, start = self._locate(edit.start - 1)
            last, last_start = self._locate(edit.end)
            region_edits = []
            if regions and first <= regions[-1].last:
                first, _, start, _, region_edits = regions.pop()
            region_edits.append(edit)
            regions.append(
                Region(first, last, start, last_start + self.chars[last], region_edits)
            )
        return regions

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``position``, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, node: int, leaf: Leaf) -> None:
        char_delta = leaf.chars - self.chars[node]
        token_delta = leaf.tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _regrow(self, updates: dict[range, list[Leaf]]) -> None:
        """Rebuild the tree to fit the existing and updated leaves, without re-tokenising."""
        nodes = list(map(Leaf, self.chars, self.tokens))
        leaves, copy_start = [], len(nodes) // 2
        for leaf_range, new_leaves in updates.items():
            leaves += nodes[copy_start : leaf_range.start] + new_leaves
            copy_start = leaf_range.stop
        leaves += nodes[copy_start:]
        self.chars, self.tokens = _build_sum_trees(
            [leaf for leaf in leaves if leaf.chars]
        )


def patch_text(
    text: str, edits: Sequence[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return ``text[start:end]`` after applying sorted, disjoint ``edits`` within that range."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])


def split_segments(text: str, size: int) -> Iterator[str]:
    """Yield segments of whole pre-tokens. All but the last have at least ``size`` characters."""
    start = 0
    while start < len(text):
        boundary = PRE_TOKEN_BOUNDARY.search(text, start + size)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def _build_leaves(text: str, size: int, count: TokenCounter) -> list[Leaf]:
    return [
        Leaf(len(segment), count(segment)) for segment in split_segments(text, size)
    ]


def _build_sum_trees(leaves: Sequence[Leaf]) -> tuple[list[int], list[int]]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()

    def build_tree(values: list[int]) -> list[int]:
        nodes = [0] * capacity + values + [0] * (capacity - len(values))
        for node in range(capacity - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return nodes

    return build_tree([leaf.chars for leaf in leaves]), build_tree(
        [leaf.tokens for leaf in leaves]
    )
