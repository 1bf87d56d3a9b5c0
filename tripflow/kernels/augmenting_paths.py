"""Maximum bipartite matching for graphs that fit in task memory, and per-block path search for larger graphs."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

_NO_NODE = -1
_ARRIVAL_TYPE = pa.struct(
    {"block": pa.int64(), "left": pa.int64(), "path": pa.list_(pa.int64())}
)


def find_maximum_matching(edges: pd.DataFrame) -> pd.DataFrame:
    """Return a maximum matching of the distinct `left` to `right` edges, trying lower `choice` values first.

    `covers_left` selects one endpoint of each matched edge so that the selected nodes form a vertex cover.
    """
    left, right = (pd.factorize(edges[side])[0] for side in ("left", "right"))
    neighbours = right[np.lexsort((edges["choice"], left))]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(left))])
    left_to_right, right_to_left = _match_greedily(offsets, neighbours)
    rng = np.random.default_rng(0)
    while True:
        path_ends, parent = _find_augmenting_paths(
            offsets, neighbours, left_to_right, right_to_left, rng
        )
        if not path_ends.size:
            matched = left_to_right[left] == right
            return (
                edges[matched]
                .drop(columns="choice")
                .assign(covers_left=parent[right[matched]] == _NO_NODE)
            )
        while path_ends.size:
            left_nodes = parent[path_ends]
            previous_mates = left_to_right[left_nodes]
            left_to_right[left_nodes], right_to_left[path_ends] = path_ends, left_nodes
            path_ends = previous_mates[previous_mates != _NO_NODE]


def find_matched_left_nodes(
    graph_ids: np.ndarray, sample_edges: Callable[..., pd.DataFrame], count: int
) -> np.ndarray:
    """Return a mask of the nodes matched on the left side of a maximum matching, fetching edges lazily.

    Node `n` appears on both sides of graph `graph_ids[n]`. `sample_edges(left_nodes, right_nodes, count, rng)` samples
    up to `count` edges per left node. Edges missed by the vertex cover are added until none remain, which proves
    that the matching is maximum (Koenig's theorem).
    """
    nodes = np.arange(graph_ids.size)
    rng = np.random.default_rng(0)
    is_matched = np.zeros(graph_ids.size, bool)
    edges = sample_edges(nodes, nodes, count, rng)
    while len(edges):
        matching = find_maximum_matching(edges)
        # Prioritise the matched edges so that the next iteration starts from a matching at least this large.
        edges.loc[matching.index, "choice"] = edges["choice"].min() - 1
        is_matched[nodes] = np.isin(nodes, matching["left"])
        uncovered_left = np.setdiff1d(
            nodes, matching["left"][matching["covers_left"]], assume_unique=True
        )
        uncovered_right = np.setdiff1d(
            nodes, matching["right"][~matching["covers_left"]], assume_unique=True
        )
        uncovered_edges = sample_edges(uncovered_left, uncovered_right, count, rng)
        is_active = np.isin(graph_ids, graph_ids[uncovered_edges["left"]])
        nodes = np.flatnonzero(is_active)
        edges = pd.concat(
            [edges[is_active[edges["left"]]], uncovered_edges], ignore_index=True
        )
    return is_matched


def explore_block(steps: pa.Table, arrivals: pa.Table) -> pa.Table:
    """Extend alternating paths breadth-first through one block of left nodes, visiting each at most once.

    `steps` holds edges with the `mate` of their right node: the `left` node matched to it, if any, and its `block`.
    `arrivals` holds a `block`, a `left` node and the `path` to that node, which is null if it was already visited.
    Returns all visited nodes, the arrivals at other blocks, and the paths to unmatched right nodes (with a null block).
    """
    steps = steps.sort_by("left").combine_chunks()
    left_nodes = steps["left"].to_numpy()
    targets = steps.select(["right", "mate"])
    queue = deque(
        sorted(arrivals.to_pylist(), key=lambda arrival: arrival["path"] or [])
    )
    visited_left = set()
    visited_right = set()
    finished_roots = set()
    results = []
    while queue:
        block, left, path = queue.popleft().values()
        if left in visited_left or (path and path[0] in finished_roots):
            continue
        visited_left.add(left)
        results.append({"block": block, "left": left})
        start = left_nodes.searchsorted(left)
        stop = left_nodes.searchsorted(left, "right")
        for right, mate in map(
            dict.values, targets[start:stop].to_pylist() if path else []
        ):
            if right not in visited_right and path[0] not in finished_roots:
                visited_right.add(right)
                if mate is None:
                    results.append({"path": [*path, right]})
                    finished_roots.add(path[0])
                else:
                    arrival = {
                        "block": mate["block"],
                        "left": mate["left"],
                        "path": [*path, right, mate["left"]],
                    }
                    (queue if mate["block"] == block else results).append(arrival)
    return pa.Table.from_struct_array(pa.array(results, _ARRIVAL_TYPE))


def _match_greedily(
    offsets: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a greedy matching by trying neighbours in order, and return the mate of each left and right node."""
    left_to_right = np.full(offsets.size - 1, _NO_NODE)
    right_to_left = np.full(neighbours.max() + 1, _NO_NODE)
    degrees = np.diff(offsets)
    for rank in range(degrees.max()):
        unmatched_left = np.flatnonzero((left_to_right == _NO_NODE) & (degrees > rank))
        candidates, first_indices = np.unique(
            neighbours[offsets[unmatched_left] + rank], return_index=True
        )
        is_free = right_to_left[candidates] == _NO_NODE
        left_nodes = unmatched_left[first_indices[is_free]]
        right_nodes = candidates[is_free]
        left_to_right[left_nodes], right_to_left[right_nodes] = right_nodes, left_nodes
    return left_to_right, right_to_left


def _find_augmenting_paths(
    offsets: np.ndarray,
    neighbours: np.ndarray,
    left_to_right: np.ndarray,
    right_to_left: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow disjoint alternating trees from all unmatched left nodes, stopping each at an unmatched right node.

    Returns one path endpoint per successful tree, and the parent left node of each right node.
    """
    parent = np.full(right_to_left.size, _NO_NODE)
    root = np.arange(left_to_right.size)
    path_end_by_root = np.full(left_to_right.size, _NO_NODE)
    frontier = np.flatnonzero(left_to_right == _NO_NODE)
    while frontier.size:
        degrees = offsets[frontier + 1] - offsets[frontier]
        sources = np.repeat(frontier, degrees)
        targets = neighbours[
            np.arange(sources.size)
            + np.repeat(offsets[frontier + 1] - degrees.cumsum(), degrees)
        ]
        # Random edge order spreads the right nodes across the trees, so each search finds many augmenting paths.
        candidate_edges = rng.permutation(np.flatnonzero(parent[targets] == _NO_NODE))
        reached, first_indices = np.unique(targets[candidate_edges], return_index=True)
        parent[reached] = sources[candidate_edges[first_indices]]
        tree_ids = root[parent[reached]]
        mates = right_to_left[reached]
        path_end_by_root[tree_ids[mates == _NO_NODE]] = reached[mates == _NO_NODE]
        is_active = path_end_by_root[tree_ids] == _NO_NODE
        frontier = mates[is_active]
        root[frontier] = tree_ids[is_active]
    return path_end_by_root[path_end_by_root != _NO_NODE], parent
