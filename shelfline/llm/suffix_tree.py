"""Longest common extension queries on a sequence, using its suffix tree and an Euler tour of that tree."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Sentinel appended to every sequence so that each suffix has a leaf. It sorts before all other symbols.
TERMINATOR = 0


class SuffixTree:
    """Suffix tree of a sequence of positive ``symbols``. Node ``i`` is the leaf for the suffix starting at ``i``."""

    def __init__(self, symbols: Sequence[int]) -> None:
        text = [*symbols, TERMINATOR]
        self._leaves = root = len(text)
        alphabet_size = max(text) + 1
        edges, depths = _build_suffix_tree(text, alphabet_size)
        tour, self._first_visits = _euler_tour(edges, alphabet_size, root)
        self._tour_depths = np.array(depths, np.int32)[tour]

    @property
    def suffix_order(self) -> np.ndarray:
        """Lexicographic sort key for each suffix, including the empty one."""
        return self._first_visits[: self._leaves]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair of distinct suffixes.

        This is the depth of their leaves' lowest common ancestor, the shallowest node between them in
        the Euler tour. Each range minimum query needs only two entries of a sparse table. Queries are
        answered as their level of the table is built, so only one level is held in memory.
        """
        visits = self._first_visits[left], self._first_visits[right]
        starts = np.minimum(*visits)
        ends = np.maximum(*visits) + 1
        levels = np.frexp(ends - starts)[1] - 1
        lcp = np.zeros(len(levels), np.int64)
        min_depths = self._tour_depths
        for level in range(1, levels.max(initial=0) + 1):
            half = 1 << level - 1
            min_depths = np.minimum(min_depths[:-half], min_depths[half:])
            query_indices = np.flatnonzero(levels == level)
            lcp[query_indices] = np.minimum(
                min_depths[starts[query_indices]],
                min_depths[ends[query_indices] - 2 * half],
            )
        return lcp


def _build_suffix_tree(
    text: list[int], alphabet_size: int
) -> tuple[dict[int, int], list[int]]:
    """Build the tree with Ukkonen's algorithm, returning its edges and each node's depth in symbols.

    Edges map ``node * alphabet_size + symbol`` to the child node. An edge's label is read from a suffix
    that passes through its child. Leaves get their final depth up front, so extending them is free.
    """
    root = len(text)
    depths = list(range(root, -1, -1))
    suffix_starts = list(range(root + 1))
    suffix_links, edges = [root] * (root + 1), {}
    # A leaf's suffix link is never followed, so leaf 0 serves as the sentinel for "no pending suffix link".
    node, suffix, pending_node = root, 0, 0
    for end, symbol in enumerate(text):
        while suffix <= end:
            match_length = end - suffix
            edge = node * alphabet_size + text[suffix + depths[node]]
            child = edges.get(edge)
            if child is None:
                edges[edge] = suffix
                suffix_links[pending_node], pending_node = node, 0
            elif depths[child] <= match_length:
                node = child
                continue
            elif (edge_symbol := text[suffix_starts[child] + match_length]) == symbol:
                suffix_links[pending_node], pending_node = node, 0
                break
            else:
                split_node = edges[edge] = len(depths)
                (
                    edges[split_node * alphabet_size + edge_symbol],
                    edges[split_node * alphabet_size + symbol],
                ) = (child, suffix)
                depths.append(match_length)
                suffix_starts.append(suffix)
                suffix_links.append(root)
                suffix_links[pending_node], pending_node = split_node, split_node
            node, suffix = suffix_links[node], suffix + 1
    return edges, depths


def _euler_tour(
    edges: dict[int, int], alphabet_size: int, root: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's Euler tour, visiting children in symbol order, and the index of each node's first visit.

    Step ``2 * node`` descends to a node, and step ``2 * node + 1`` returns from it to its parent.
    """
    keys = np.fromiter(edges, np.int64, len(edges))
    sort_indices = np.argsort(keys)
    parents = keys[sort_indices] // alphabet_size
    children = np.fromiter(edges.values(), np.int64, len(edges))[sort_indices]
    is_first_child = np.diff(parents, prepend=-1) != 0
    is_last_child = np.diff(parents, append=-1) != 0

    steps = np.arange(2 * len(edges) + 2)
    next_steps, target_nodes = steps + 1, steps // 2
    next_steps[2 * parents[is_first_child]] = 2 * children[is_first_child]
    next_steps[2 * children + 1] = np.where(
        is_last_child, 2 * parents + 1, 2 * np.append(children[1:], 0)
    )
    target_nodes[2 * children + 1] = parents

    step, successors = 2 * root, next_steps.tolist()
    tour_steps = np.array(
        [step, *[step := successors[step] for _ in range(2 * len(edges))]]
    )
    visit_times = np.zeros(len(steps), np.int64)
    visit_times[tour_steps] = np.arange(len(tour_steps))
    return target_nodes[tour_steps], visit_times[::2]
