"""Exact Jaccard similarity join of two bounded collections of ordered sets, using a prefix tree.

The build side is indexed in a tree where sets with a common prefix share a path. All probe-side sets
traverse the tree together, so the overlap with a shared path is computed once. A probe set is pruned from
a subtree as soon as its current overlap plus the maximum remaining overlap cannot meet the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelworks.llm.ragged import sizes_to_offsets, part_indices


class WeightedSets(NamedTuple):
    """Sets with cardinalities `sizes`. `counts` splits the flat `elements` and `weights` arrays into sets.

    Elements are sorted ascending within a set and have the same weight in every set. Members that cannot
    occur in any other set may be omitted.
    """

    sizes: np.ndarray
    counts: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


@dataclass
class _Node:
    """A tree node with the `path` from its parent, and the minimum set size and maximum listed weight in its subtree."""

    path: np.ndarray
    smallest: int
    heaviest: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


def find_similar_sets(
    build_sets: WeightedSets, probe_sets: WeightedSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield build set indices, each with the indices and overlaps of the probe sets that meet the threshold."""
    vocabulary, first_indices, ranks = np.unique(
        build_sets.elements, return_index=True, return_inverse=True
    )
    weights = build_sets.weights[first_indices].astype(np.int64)
    probes = _ProbeSets(probe_sets, vocabulary)
    root = _Node(ranks[:0], 0, 0)
    for set_id, (start, end) in enumerate(
        pairwise(sizes_to_offsets(build_sets.counts).tolist())
    ):
        _insert(
            root,
            ranks[start:end],
            set_id,
            int(build_sets.sizes[set_id]),
            int(build_sets.weights[start:end].sum()),
        )

    def meets_threshold(
        overlaps: np.ndarray, probe_ids: np.ndarray, size: int
    ) -> np.ndarray:
        union_sizes = probe_sets.sizes[probe_ids] + size - overlaps
        return overlaps * threshold.denominator >= union_sizes * threshold.numerator

    all_probe_ids = np.arange(len(probe_sets.sizes))
    stack = [
        (node, all_probe_ids, np.zeros_like(all_probe_ids), 0)
        for node in root.children.values()
    ]
    while stack:
        node, active_ids, overlaps, prefix_weight = stack.pop()
        overlaps = overlaps + weights[node.path] @ probes.holding(node.path, active_ids)
        prefix_weight += int(weights[node.path].sum())
        max_remaining = np.minimum(
            probes.weight_after(node.path[-1], active_ids),
            node.heaviest - prefix_weight,
        )
        is_candidate = meets_threshold(
            overlaps + max_remaining, active_ids, node.smallest
        )
        active_ids, overlaps = active_ids[is_candidate], overlaps[is_candidate]
        if len(active_ids):
            for set_id in node.ending:
                is_match = meets_threshold(
                    overlaps, active_ids, build_sets.sizes[set_id]
                )
                yield set_id, active_ids[is_match], overlaps[is_match]
            stack.extend(
                (child, active_ids, overlaps, prefix_weight)
                for child in node.children.values()
            )


def _insert(node: _Node, path: np.ndarray, set_id: int, size: int, weight: int) -> None:
    while len(path):
        parent = node
        node = node.children.setdefault(int(path[0]), _Node(path, size, weight))
        min_len = min(len(path), len(node.path))
        mismatches = np.flatnonzero(path[:min_len] != node.path[:min_len])
        prefix_len = int(mismatches[0]) if len(mismatches) else min_len
        if prefix_len < len(node.path):
            split_node = _Node(
                node.path[:prefix_len],
                node.smallest,
                node.heaviest,
                {int(node.path[prefix_len]): node},
            )
            node.path = node.path[prefix_len:]
            node = parent.children[int(path[0])] = split_node
        node.smallest, node.heaviest = min(node.smallest, size), max(
            node.heaviest, weight
        )
        path = path[prefix_len:]
    node.ending.append(set_id)


class _ProbeSets:
    """Probe-side sets, restricted to the elements in the tree (`known`) and encoded by rank among them."""

    def __init__(self, sets: WeightedSets, known: np.ndarray):
        is_known = np.isin(sets.elements, known)
        probe_ids = part_indices(sets.counts)[is_known]
        ranks = np.searchsorted(known, sets.elements[is_known])
        self._width = len(known)
        self._keys = probe_ids * self._width + ranks
        self._weight_before = sizes_to_offsets(sets.weights[is_known])
        self._weight_through = self._weight_before[
            np.cumsum(np.bincount(probe_ids, minlength=len(sets.counts)))
        ]
        self._bits = np.zeros((len(known), -(-len(sets.counts) // 8)), np.uint8)
        np.bitwise_or.at(
            self._bits, (ranks, probe_ids // 8), (128 >> probe_ids % 8).astype(np.uint8)
        )

    def holding(self, ranks: np.ndarray, probe_ids: np.ndarray) -> np.ndarray:
        """Return a 0/1 membership matrix with one row per element rank and one column per selected probe set."""
        return np.unpackbits(self._bits[ranks], axis=1)[:, probe_ids]

    def weight_after(self, rank: int, probe_ids: np.ndarray) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._keys, probe_ids * self._width + rank, "right"
        )
        return self._weight_through[probe_ids] - self._weight_before[suffix_starts]
