"""A trie of globally ordered, weighted sets for batched Jaccard similarity search.

Sets with a common prefix share a path, so that prefix's overlap with a probe is computed only once. At
each node, any further overlap is bounded by both the probe's remaining weight and the largest remaining
weight of a set in the subtree. The subtree is pruned for probes whose upper bound misses the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np

from hearthlake.llm.words import offsets_to_group_ids, lengths_to_offsets


class OrderedSet(NamedTuple):
    """A document's shared tokens, sorted by (frequency, token). `size` also counts its unshared shingles."""

    doc_id: int
    size: int
    frequencies: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray


@dataclass
class _Node:
    edge: np.ndarray
    smallest_size: int
    most_left: int
    sets_below: np.ndarray
    sets_ending: list[int]
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie keyed by each token's rank among the tokens of the indexed sets."""

    def __init__(self, sets: Sequence[OrderedSet]) -> None:
        self.sets = sets
        frequencies, tokens, weights, offsets = _concatenate_sets(sets)
        self._tokens, first_indices, token_indices = np.unique(
            tokens, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(frequencies[first_indices], kind="stable")
        self._ranks = np.argsort(rank_order)
        self._weights = weights[first_indices][rank_order]
        self._root = self._build(np.split(self._ranks[token_indices], offsets[1:-1]))

    def __len__(self) -> int:
        """Return the number of distinct tokens. A search allocates this many bytes per probe."""
        return len(self._tokens)

    def _build(self, paths: list[np.ndarray]) -> _Node:
        sizes = np.array([ordered_set.size for ordered_set in self.sets])
        total_weights = np.array(
            [ordered_set.weights.sum() for ordered_set in self.sets]
        )
        sorted_indices = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        roots: list[_Node] = []
        stack = [(roots, sorted_indices, 0, 0)]
        while stack:
            siblings, set_indices, depth, prefix_weight = stack.pop()
            # The longest common prefix of sorted paths is that of the first and last path.
            first = paths[set_indices[0]][depth:]
            last = paths[set_indices[-1]][depth:]
            length = min(len(first), len(last))
            edge = first[: np.append(first[:length] != last[:length], True).argmax()]
            depth, prefix_weight = (
                depth + len(edge),
                prefix_weight + self._weights[edge].sum(),
            )
            terminals = [i for i in set_indices if len(paths[i]) == depth]
            node = _Node(
                edge,
                sizes[set_indices].min(),
                total_weights[set_indices].max() - prefix_weight,
                np.array(set_indices),
                terminals,
            )
            siblings.append(node)
            for _, branch in groupby(
                set_indices[len(terminals) :], key=lambda i: paths[i][depth]
            ):
                stack.append((node.children, list(branch), depth, prefix_weight))
        return roots[0]

    def search(
        self,
        probes: Sequence[OrderedSet],
        threshold_pct: int,
        probe_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) for matches with a Jaccard similarity of at least `threshold_pct` percent.

        `probe_filter(set_indices, probe_indices)` returns a mask of the probes still to compare with any of those sets.
        """
        _, tokens, weights, offsets = _concatenate_sets(probes)
        token_indices = np.minimum(np.searchsorted(self._tokens, tokens), len(self) - 1)
        is_indexed = self._tokens[token_indices] == tokens
        ranks = self._ranks[token_indices[is_indexed]]
        probe_indices = offsets_to_group_ids(offsets)[is_indexed]
        membership = np.zeros((len(self), len(probes)), bool)
        membership[ranks, probe_indices] = True
        flat_indices = probe_indices * len(self) + ranks
        cum_weights = lengths_to_offsets(weights[is_indexed])
        end_cum_weights = cum_weights[
            np.searchsorted(probe_indices, np.arange(len(probes)), "right")
        ]
        sizes = np.array([probe.size for probe in probes])

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            needs_comparison = probe_filter(node.sets_below, active)
            active, overlap = active[needs_comparison], overlap[needs_comparison]
            if active.size and node.edge.size:
                overlap = overlap + np.einsum(
                    "t,tp->p",
                    self._weights[node.edge],
                    membership[node.edge][:, active],
                )
                suffix_starts = np.searchsorted(
                    flat_indices, active * len(self) + node.edge[-1], "right"
                )
                max_overlap = overlap + np.minimum(
                    end_cum_weights[active] - cum_weights[suffix_starts], node.most_left
                )
                can_match = _meets_jaccard_threshold(
                    max_overlap, sizes[active], node.smallest_size, threshold_pct
                )
                active, overlap = active[can_match], overlap[can_match]
            if not active.size:
                continue
            for i in node.sets_ending:
                yield i, active[
                    _meets_jaccard_threshold(
                        overlap, sizes[active], self.sets[i].size, threshold_pct
                    )
                ]
            stack.extend((child, active, overlap) for child in node.children)


def _meets_jaccard_threshold(
    overlap: np.ndarray, sizes: np.ndarray, other_size: int, threshold_pct: int
) -> np.ndarray:
    return 100 * overlap >= threshold_pct * (sizes + other_size - overlap)


def _concatenate_sets(
    sets: Sequence[OrderedSet],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    _, _, frequencies, tokens, weights = zip(*sets)
    offsets = lengths_to_offsets(np.array([len(set_tokens) for set_tokens in tokens]))
    return (
        np.concatenate(frequencies),
        np.concatenate(tokens),
        np.concatenate(weights),
        offsets,
    )
