"""A trie of sorted token sets for batched Jaccard similarity search.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
The additional overlap in a subtree is bounded by both the probe's remaining token count and the
subtree's longest suffix. The subtree is pruned if this upper bound cannot reach the threshold.

Sets are token arrays in ascending order. A set's size may exceed its array length, because tokens
known to be unique to that set can be omitted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from innpick.llm.words import lengths_to_offsets, get_run_positions


class SetFamily:
    """Token sets stored contiguously, with tokens mapped to order-preserving ids starting at 0.

    An inverted index stores each token's exceptions: the sets that contain it or, if most sets do,
    the sets that lack it. The cost of counting overlaps among near-duplicates therefore scales with
    their differences rather than their shared tokens.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        _, self._tokens, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._n_tokens = len(counts)
        self._offsets = lengths_to_offsets(lengths)
        set_ids = np.repeat(np.arange(len(lengths)), lengths)
        self._by_set = set_ids * self._n_tokens + self._tokens
        self._is_usual = 2 * counts > len(lengths)
        expected = np.flatnonzero(self._is_usual)[:, None] * len(lengths) + np.arange(
            len(lengths)
        )
        actual = self._tokens * len(lengths) + set_ids
        mismatches = np.setxor1d(actual, expected.ravel(), assume_unique=True)
        token_ids, self._exceptions = np.divmod(mismatches, len(lengths))
        self._exception_offsets = lengths_to_offsets(
            np.bincount(token_ids, minlength=len(counts))
        )

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def n_from(self, token: int, set_ids: np.ndarray) -> np.ndarray:
        """Count the tokens greater than or equal to ``token`` in each of the given sets."""
        positions = np.searchsorted(self._by_set, set_ids * self._n_tokens + token)
        return self._offsets[set_ids + 1] - positions

    def n_among(self, tokens: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with ``tokens``."""
        frequent = tokens[self._is_usual[tokens]]
        rare = tokens[~self._is_usual[tokens]]
        return len(frequent) - self._n_exceptions(frequent) + self._n_exceptions(rare)

    def _n_exceptions(self, tokens: np.ndarray) -> np.ndarray:
        set_ids = self._exceptions[get_run_positions(self._exception_offsets, tokens)]
        return np.bincount(set_ids, minlength=len(self.sizes))


@dataclass
class _Node:
    """A trie node. ``longest_rest`` is measured from the start of its incoming ``edge``."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    ending: list[int]
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie over the sets in ``family`` selected by ``set_ids``."""

    def __init__(self, family: SetFamily, set_ids: Sequence[int]):
        self._family = family
        self._roots: list[_Node] = []
        sorted_ids = sorted(set_ids, key=lambda i: family[i].astype(">i8").tobytes())
        stack = [(self._roots, sorted_ids, 0)] if sorted_ids else []
        while stack:
            siblings, members, start = stack.pop()
            first = family[members[0]]
            last = family[members[-1]]
            end = start + _common_prefix_length(first[start:], last[start:])
            max_len = max(len(family[i]) for i in members)
            terminals = [i for i in members if len(family[i]) == end]
            node = _Node(
                first[start:end],
                max_len - start,
                family.sizes[members].min(),
                terminals,
            )
            siblings.append(node)
            for _, branch in groupby(
                members[len(terminals) :], lambda i, pos=end: family[i][pos]
            ):
                stack.append((node.children, list(branch), end))

    def matches(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed set ids, each with all ``probes`` whose similarity meets ``threshold``."""
        family = self._family

        def meets_threshold(
            overlap: np.ndarray, ids: np.ndarray, other_size: int
        ) -> np.ndarray:
            union = family.sizes[ids] + other_size - overlap
            return overlap * threshold.denominator >= union * threshold.numerator

        stack = [
            (root, probes, np.zeros(len(probes), np.int64)) for root in self._roots
        ]
        while stack:
            node, candidates, overlap = stack.pop()
            if len(node.edge):
                max_gain = np.minimum(
                    family.n_from(node.edge[0], candidates), node.longest_rest
                )
                can_match = meets_threshold(
                    overlap + max_gain, candidates, node.smallest_size
                )
                if not can_match.any():
                    continue
                candidates = candidates[can_match]
                overlap = overlap[can_match] + family.n_among(node.edge)[candidates]
            for set_id in node.ending:
                yield set_id, candidates[
                    meets_threshold(overlap, candidates, family.sizes[set_id])
                ]
            stack.extend((child, candidates, overlap) for child in node.children)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.argmax(np.append(a[:length] != b[:length], True)))
