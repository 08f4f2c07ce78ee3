"""Cluster similar sets within a block using a trie and union-find.

Sets are ascending sequences of weighted tokens. Sets with a common prefix share a path in the trie,
so a query computes its overlap with that prefix once for all of them. A subtree is pruned when the
upper bound on the overlap cannot reach the threshold, or when all of its sets are already in the
query's connected component.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate, repeat


@dataclass(slots=True)
class _Node:
    """A compressed trie node: the tokens shared by all sets in its subtree, plus pruning bounds."""

    tokens: list[int]
    least_size: int
    most_remaining: int
    # A member known to be connected to every set in this subtree.
    owner: int | None
    children: dict[int, _Node] = field(default_factory=dict)
    ending: list[tuple[int, int]] = field(default_factory=list)


class SetTrie:
    """Trie that connects members whose sets meet a Jaccard similarity threshold."""

    def __init__(self, threshold: Fraction):
        self.nodes_visited = 0
        self._ratio = threshold.numerator, threshold.numerator + threshold.denominator
        self._top: dict[int, _Node] = {}
        self._weights: dict[int, int] = {}
        self._parents: dict[int, int] = {}

    def add(
        self, member: int, size: int, tokens: list[int], weights: list[int]
    ) -> None:
        """Connect a set to all similar sets in the trie, then insert it.

        `size` may exceed the sum of `weights` by the number of elements unique to this set. Sets
        added under the same `member` are treated as connected.
        """
        for other, _ in self.probe(member, size, tokens, weights):
            min_root, max_root = sorted((self._root(member), self._root(other)))
            self._parents[max_root] = min_root
        self.store(member, size, tokens, weights)

    def links(self) -> dict[int, int]:
        """Map each non-root member to the smallest member of its connected component."""
        return {member: self._root(member) for member in self._parents}

    def probe(
        self, member: int, size: int, tokens: list[int], weights: list[int]
    ) -> Iterator[tuple[int, float]]:
        """Yield (member, similarity) for each similar set not yet connected to `member`."""
        token_weights = dict(zip(tokens, weights))
        remaining = _suffix_weights(weights)
        stack = [(node, 0) for node in self._top.values()]
        while stack:
            node, overlap = stack.pop()
            if self._connected(node.owner, member):
                continue
            suffix_weight = remaining[bisect_right(tokens, node.tokens[0] - 1)]
            if not self._suffices(overlap + suffix_weight, size, node.least_size):
                continue
            self.nodes_visited += 1
            overlap += sum(map(token_weights.get, node.tokens, repeat(0)))
            suffix_weight = remaining[bisect_right(tokens, node.tokens[-1])]
            if not self._suffices(
                overlap + min(suffix_weight, node.most_remaining), size, node.least_size
            ):
                continue
            for other, other_size in node.ending:
                if self._suffices(overlap, size, other_size) and not self._connected(
                    other, member
                ):
                    yield other, overlap / (size + other_size - overlap)
                    if self._connected(node.owner, member):
                        break
            stack.extend((child, overlap) for child in node.children.values())

    def store(
        self, member: int, size: int, tokens: list[int], weights: list[int]
    ) -> None:
        """Insert a set without connecting it to similar sets."""
        self._weights.update(zip(tokens, weights))
        siblings = self._top
        depth = 0
        remaining = _suffix_weights(weights)
        while depth < len(tokens):
            node = siblings.get(tokens[depth])
            if node is None:
                node = siblings[tokens[depth]] = _Node(tokens[depth:], size, 0, member)
            prefix_len = _common_prefix_length(
                node.tokens, tokens[depth : depth + len(node.tokens)]
            )
            if prefix_len < len(node.tokens):
                node = siblings[tokens[depth]] = self._split(node, prefix_len)
            depth += prefix_len
            node.least_size = min(node.least_size, size)
            node.most_remaining = max(node.most_remaining, remaining[depth])
            if not self._connected(node.owner, member):
                node.owner = None
            siblings = node.children
            if depth == len(tokens):
                node.ending.append((member, size))

    def _split(self, node: _Node, prefix_len: int) -> _Node:
        """Split a node, returning a new parent that holds its first `prefix_len` tokens."""
        prefix, node.tokens = node.tokens[:prefix_len], node.tokens[prefix_len:]
        remaining = node.most_remaining + sum(map(self._weights.get, node.tokens))
        return _Node(
            prefix, node.least_size, remaining, node.owner, {node.tokens[0]: node}
        )

    def _suffices(self, overlap: int, size: int, other_size: int) -> bool:
        """Return whether overlap / (size + other_size - overlap) meets the threshold."""
        return overlap * self._ratio[1] >= (size + other_size) * self._ratio[0]

    def _connected(self, other: int | None, member: int) -> bool:
        return other is not None and self._root(other) == self._root(member)

    def _root(self, member: int) -> int:
        parents = self._parents
        while (parent := parents.get(member, member)) != member:
            parents[member] = parents.get(parent, parent)
            member = parent
        return member


def _suffix_weights(weights: list[int]) -> list[int]:
    """Return the suffix sums of `weights`, with a trailing 0."""
    return [*accumulate(reversed(weights), initial=0)][::-1]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    if left == right:
        return len(left)
    return next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), len(right))
