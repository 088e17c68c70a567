"""A ternary search tree over integer sequences (Bentley and Sedgewick, 1997).

Each node represents one distinct prefix. Its `equal` link points to the prefixes that are one
symbol longer. Its `lower` and `higher` links point to sibling prefixes, which differ from it only
in the last symbol.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

NONE = -1


class TernaryTree:
    """An array-backed ternary search tree with node ids assigned in creation order.

    All operations are iterative, so sequence length is not bounded by the recursion limit.
    """

    def __init__(self):
        self._top = [NONE]
        self._symbols: list[int] = []
        self._lower: list[int] = []
        self._equal: list[int] = []
        self._higher: list[int] = []

    def __len__(self) -> int:
        return len(self._symbols)

    def insert(self, sequence: Sequence[int]) -> list[int]:
        """Insert a sequence and return the node id of each of its prefixes."""
        symbols = self._symbols
        lower = self._lower
        equal = self._equal
        higher = self._higher
        path, links, link_idx = [], self._top, 0
        for symbol in sequence:
            while (node := links[link_idx]) != NONE and symbols[node] != symbol:
                links = lower if symbol < symbols[node] else higher
                link_idx = node
            if node == NONE:
                node = links[link_idx] = len(symbols)
                symbols.append(symbol)
                for child_links in (lower, equal, higher):
                    child_links.append(NONE)
            path.append(node)
            links, link_idx = equal, node
        return path

    def insert_sorted(self, sequences: Sequence[Sequence[int]]) -> list[list[int]]:
        """Insert sorted sequences median-first to balance the tree, and return their paths."""
        paths = [[]] * len(sequences)
        spans = deque([range(len(sequences))])
        while spans:
            if span := spans.popleft():
                mid = len(span) // 2
                paths[span[mid]] = self.insert(sequences[span[mid]])
                spans += span[:mid], span[mid + 1 :]
        return paths

    def traverse(self) -> Iterator[tuple[int, int, int]]:
        """Yield (node, parent prefix node, depth) in preorder, with depth in links from the root."""
        stack = [(self._top[0], NONE, 0)]
        while stack:
            node, parent, depth = stack.pop()
            if node != NONE:
                yield node, parent, depth
                stack.append((self._higher[node], parent, depth + 1))
                stack.append((self._equal[node], node, depth + 1))
                stack.append((self._lower[node], parent, depth + 1))
