"""Prune candidates by propagating inner product bounds down a spanning tree of anchors.

If two anchors are ``d`` apart, their scores for a candidate ``x`` differ by at most ``d * |x|``. A
candidate's bounds at the parent therefore bound its score at the child, and the exact score is
computed only if those bounds overlap one of the child's score windows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Bounds are floats and scores are integers. This fraction of the max score covers rounding error.
_TOLERANCE = 1e-9


class AnchorTree(NamedTuple):
    """The parent index and distance to the parent for each anchor, in traversal order.

    The root comes first and is its own parent.
    """

    parents: np.ndarray
    distances: np.ndarray


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))


def cast_to_exact_dtype(
    anchors: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that keeps all partial inner products exact."""
    score_bound = row_norms(anchors).max(initial=1) * row_norms(candidates).max(
        initial=1
    )
    dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else np.int64
    )
    return anchors.astype(dtype), candidates.astype(dtype)


def build_spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, AnchorTree]:
    """Return a traversal order for the vectors and their minimum spanning tree in that order.

    The traversal is depth-first and visits each node's largest subtree last, so the number of
    visited nodes with unvisited children never exceeds the logarithm of the node count.
    """
    insertion_order, parents = _prim_mst(vectors.astype(np.float64))
    subtree_sizes = np.ones(len(vectors), np.int64)
    children = [[] for _ in insertion_order]
    for node in reversed(insertion_order[1:]):
        subtree_sizes[parents[node]] += subtree_sizes[node]
        children[parents[node]].append(node)
    visited, stack = [], [insertion_order[0]]
    while stack:
        visited.append(stack.pop())
        stack += sorted(children[visited[-1]], key=lambda child: -subtree_sizes[child])
    order = np.array(visited)
    distances = row_norms(vectors[order] - vectors[parents[order]])
    return order, AnchorTree(np.argsort(order)[parents[order]], distances)


def _prim_mst(points: np.ndarray) -> tuple[list[int], np.ndarray]:
    squared_norms = np.square(points).sum(axis=1)
    parents = np.zeros(len(points), np.int64)
    min_costs = np.full(len(points), np.inf)
    unvisited = np.ones(len(points), bool)
    insertion_order = [0]
    while len(insertion_order) < len(points):
        current = insertion_order[-1]
        unvisited[current], min_costs[current] = False, np.inf
        squared_distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        is_closer = unvisited & (squared_distances < min_costs)
        parents[is_closer], min_costs[is_closer] = current, squared_distances[is_closer]
        insertion_order.append(int(min_costs.argmin()))
    return insertion_order, parents


def rescore(
    tree: AnchorTree,
    anchors: np.ndarray,
    windows: Sequence[np.ndarray],
    candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each anchor, yield the indices and scores of candidates that may fall within a window.

    ``windows`` holds one array of (min score, max score) rows per anchor. Pruned candidates are
    guaranteed to fall outside all of that anchor's windows.
    """
    anchor_norms = row_norms(anchors)
    candidate_norms = row_norms(candidates)
    margin = 1 + _TOLERANCE * anchor_norms.max() * candidate_norms.max(initial=0)
    anchors, candidates = cast_to_exact_dtype(anchors, candidates)
    pending_children = np.bincount(tree.parents[1:], minlength=len(anchors))
    cached_bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for node, (parent, distance) in enumerate(zip(tree.parents, tree.distances)):
        upper = anchor_norms[node] * candidate_norms
        lower = -upper
        if node:
            max_delta = distance * candidate_norms
            lower = np.maximum(lower, cached_bounds[parent][0] - max_delta)
            upper = np.minimum(upper, cached_bounds[parent][1] + max_delta)
            pending_children[parent] -= 1
            if not pending_children[parent]:
                del cached_bounds[parent]
        overlaps = np.zeros(len(candidate_norms), bool)
        for min_score, max_score in windows[node]:
            overlaps |= (upper >= min_score - margin) & (lower <= max_score + margin)
        indices = np.flatnonzero(overlaps)
        scores = (candidates.take(indices, axis=0) @ anchors[node]).astype(np.int64)
        lower[indices] = upper[indices] = scores
        if pending_children[node]:
            cached_bounds[node] = lower, upper
        yield indices, scores
