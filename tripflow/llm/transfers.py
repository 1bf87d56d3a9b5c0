"""Plan shard rebalancing to new capacities as a minimum-cost flow from old shards to new shards."""

from collections.abc import Sequence

import numpy as np


def plan_min_cost_transfers(
    sizes: Sequence[int], capacities: Sequence[int], costs: np.ndarray | None = None
) -> np.ndarray:
    """Return the bytes to transfer from each old shard (row) to each new shard (column).

    Bytes on the diagonal stay in place at no cost. Moving a byte costs 1, or the positive integer in `costs[old, new]`.
    Uses successive shortest paths. The problem size depends only on the shard counts, not on their contents.
    """
    surplus = np.array(sizes, np.int64)
    free_capacity = np.array(capacities, np.int64)
    if surplus.sum() > free_capacity.sum():
        raise ValueError(
            f"{surplus.sum()} bytes do not fit into capacities of {free_capacity.sum()}"
        )
    unit_costs = (
        np.ones((surplus.size, free_capacity.size))
        if costs is None
        else np.array(costs, float)
    )
    flow = np.zeros(unit_costs.shape, np.int64)

    # Keeping everything that fits in place is free, so this initial flow is optimal for its volume.
    # Later augmenting paths may still reroute some of it.
    diagonal = np.arange(min(flow.shape))
    unit_costs[diagonal, diagonal] = 0
    flow[diagonal, diagonal] = np.minimum(surplus[diagonal], free_capacity[diagonal])
    surplus -= flow.sum(axis=1)
    free_capacity -= flow.sum(axis=0)

    while surplus.any():
        old_shards, new_shards = _find_shortest_path(
            unit_costs, flow, surplus, free_capacity
        )
        amount = min(
            surplus[old_shards[0]],
            free_capacity[new_shards[-1]],
            *flow[old_shards[1:], new_shards[:-1]],
        )
        flow[old_shards, new_shards] += amount
        flow[old_shards[1:], new_shards[:-1]] -= amount
        surplus[old_shards[0]] -= amount
        free_capacity[new_shards[-1]] -= amount
    return flow


def _find_shortest_path(
    unit_costs: np.ndarray,
    flow: np.ndarray,
    surplus: np.ndarray,
    free_capacity: np.ndarray,
) -> tuple[list, list]:
    """Find the cheapest augmenting path from surplus to free capacity, using Bellman-Ford on the residual graph."""
    dist_to_old = np.where(surplus > 0, 0, np.inf)
    dist_to_new = np.full(free_capacity.size, np.inf)
    predecessor_of_new = np.full(free_capacity.size, -1)
    predecessor_of_old = np.full(surplus.size, -1)
    reverse_costs = np.where(flow > 0, -unit_costs, np.inf).T
    while _relax_edges(dist_to_old, unit_costs, dist_to_new, predecessor_of_new):
        _relax_edges(dist_to_new, reverse_costs, dist_to_old, predecessor_of_old)
    old_shards = []
    new_shards = []
    new_shard = np.argmin(np.where(free_capacity > 0, dist_to_new, np.inf))
    while new_shard >= 0:
        new_shards.insert(0, new_shard)
        old_shards.insert(0, predecessor_of_new[new_shard])
        new_shard = predecessor_of_old[old_shards[0]]
    return old_shards, new_shards


def _relax_edges(
    source_dist: np.ndarray,
    edge_costs: np.ndarray,
    target_dist: np.ndarray,
    predecessors: np.ndarray,
) -> bool:
    """Relax all edges, updating `target_dist` and `predecessors` in place. Return whether any distance improved."""
    candidate_dist = source_dist[:, None] + edge_costs
    improved = candidate_dist.min(axis=0) < target_dist
    target_dist[improved], predecessors[improved] = candidate_dist[:, improved].min(
        axis=0
    ), candidate_dist[:, improved].argmin(axis=0)
    return improved.any()
