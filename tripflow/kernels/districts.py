"""Partition a region's tiles into connected districts with a high share of internal trips.

Adjacent districts are merged based on the trips between them, and their boundaries are then refined to increase
modularity (Newman and Girvan, 2004). The result is the best candidate partition that satisfies the constraints.
Only tile pairs that are adjacent or share trips are held in memory.
"""

from collections import deque

import numpy as np
import pandas as pd

# Boundary refinement tries increasing balance weights until the district sizes are balanced.
_BALANCE_WEIGHTS = (1, 2, 4, 8)


def districts(
    flows: pd.DataFrame, min_trips: int, min_balance: float, min_internal_share: float
) -> pd.DataFrame:
    """Return the `zone`, `trips` and `internal_trips` of each tile `x`, `y` in one region.

    Each flow counts the `trips` from tile `x`, `y` to tile `to_x`, `to_y`, which is negative outside the service area.
    """
    in_area_flows = flows[flows["to_x"] >= 0]
    endpoints = np.concatenate([flows[["x", "y"]], in_area_flows[["to_x", "to_y"]]])
    tiles, tile_ids = np.unique(endpoints, axis=0, return_inverse=True)
    origins = tile_ids[: len(flows)]
    destinations = tile_ids[len(flows) :]
    demand = np.bincount(origins, flows["trips"], len(tiles))
    origins = origins[flows["to_x"] >= 0]
    trips = in_area_flows["trips"].to_numpy(float)

    partition = _DistrictPartition(tiles, origins, destinations, trips, demand)
    labels = partition.best(min_trips, min_balance, min_internal_share)
    demand_rank = np.argsort(np.argsort(-np.bincount(labels, demand), kind="stable"))
    internal_trips = partition.staying(labels)
    columns = {"x": tiles[:, 0], "y": tiles[:, 1], "zone": demand_rank[labels] + 1}
    return pd.DataFrame(
        columns
        | {
            "trips": demand.astype(np.int64),
            "internal_trips": internal_trips.astype(np.int64),
        }
    )


def _touching(tiles: np.ndarray, tile: int) -> list[int]:
    """Return a tile's Gabriel graph neighbours, testing candidates nearest first and pruning those behind each."""
    dx = tiles[:, 0] - tiles[tile, 0]
    dy = tiles[:, 1] - tiles[tile, 1]
    sq_distances = dx * dx + dy * dy
    candidates = np.flatnonzero(sq_distances)
    neighbours = []
    while candidates.size:
        nearest = candidates[sq_distances[candidates].argmin()]
        dot_products = dx * dx[nearest] + dy * dy[nearest]
        if np.count_nonzero(sq_distances <= dot_products) == 2:
            neighbours.append(int(nearest))
        candidates = candidates[dot_products[candidates] < sq_distances[nearest]]
    return sorted(neighbours)


class _DistrictPartition:
    """Partitions tiles into districts that are connected in the Gabriel graph.

    Two tiles are adjacent if no other lies in the circle between them, so empty land does not split a district.
    """

    def __init__(
        self,
        tiles: np.ndarray,
        origins: np.ndarray,
        destinations: np.ndarray,
        trips: np.ndarray,
        demand: np.ndarray,
    ):
        self._tiles = tiles
        self._flows = (origins, destinations, trips)
        self._demand = demand
        self._volume = demand + np.bincount(destinations, trips, len(tiles))
        self._touching = [_touching(tiles, tile) for tile in range(len(tiles))]
        edges = [
            (tile, neighbour)
            for tile, neighbours in enumerate(self._touching)
            for neighbour in neighbours
        ]
        self._sides = np.array(edges, int).reshape(-1, 2).T
        sources = np.append(origins, destinations)
        targets = np.append(destinations, origins)
        order = np.argsort(sources)
        order = order[(sources != targets)[order]]
        splits = np.searchsorted(sources[order], np.arange(1, len(tiles)))
        self._partners = np.split(targets[order], splits)
        self._links = np.split(np.tile(trips, 2)[order], splits)

    def best(
        self, min_trips: int, min_balance: float, min_internal_share: float
    ) -> np.ndarray:
        labels = np.arange(self._demand.size)
        best_labels = np.zeros(self._demand.size, int)
        best_score = 0
        internal_trips = self.staying(labels).sum()
        while labels.max() > 1:
            labels, shared_trips = self._smallest_merged(labels)
            internal_trips += shared_trips
            # Refinement only gains a few percentage points, so skip partitions that are far too fine-grained.
            if internal_trips < 0.6 * min_internal_share * self._demand.sum():
                continue
            for weight in (
                _BALANCE_WEIGHTS
                if (labels.max() + 1) * min_trips <= self._demand.sum()
                else ()
            ):
                refined = self._borders_moved(labels, weight)
                labels = refined if weight == _BALANCE_WEIGHTS[0] else labels
                trips = np.bincount(refined, self._demand)
                if trips.min() >= max(min_trips, min_balance * trips.max()):
                    if (
                        self._inside(refined) > min_internal_share * trips
                    ).all() and self._score(refined) > best_score:
                        best_labels = refined
                        best_score = self._score(refined)
                    break
            internal_trips = self.staying(labels).sum()
        return best_labels

    def staying(self, labels: np.ndarray) -> np.ndarray:
        """Count the trips from each tile that end in the same district."""
        origins, destinations, trips = self._flows
        return np.bincount(
            origins, trips * (labels[origins] == labels[destinations]), labels.size
        )

    def _inside(self, labels: np.ndarray) -> np.ndarray:
        return np.bincount(labels, self.staying(labels))

    def _score(self, labels: np.ndarray) -> float:
        shares = np.bincount(labels, self._volume) / self._volume.sum()
        return 2 * self._inside(labels).sum() / self._volume.sum() - shares @ shares

    def _smallest_merged(self, labels: np.ndarray) -> tuple[np.ndarray, float]:
        """Merge the smallest district into the neighbour with the highest ratio of shared trips to volume.

        Returns the new labels and the number of trips between the two merged districts.
        """
        volumes = np.bincount(labels, self._volume)
        is_member = labels == volumes.argmin()
        members, (sources, targets) = np.flatnonzero(is_member), self._sides
        neighbours = np.unique(targets[is_member[sources] & ~is_member[targets]])
        shared_trips = sum(self._shared(labels, tile, volumes.size) for tile in members)
        sq_distances = [
            ((self._tiles[members] - self._tiles[tile]) ** 2).sum(axis=1).min()
            for tile in neighbours
        ]
        best_label = labels[
            neighbours[
                np.lexsort(
                    (sq_distances, -(shared_trips / volumes)[labels[neighbours]])
                )[0]
            ]
        ]
        merged = np.where(is_member, best_label, labels)
        return merged - (merged > volumes.argmin()), shared_trips[best_label]

    def _shared(self, labels: np.ndarray, tile: int, count: int) -> np.ndarray:
        """Count the trips between a tile and the other tiles in each of the `count` districts."""
        return np.bincount(labels[self._partners[tile]], self._links[tile], count)

    def _borders_moved(self, labels: np.ndarray, balance_weight: float) -> np.ndarray:
        """Reassign boundary tiles to adjacent districts until no move yields a gain, keeping districts connected."""
        labels, has_moved = labels.copy(), True
        penalty = balance_weight * self._volume / self._volume.sum()
        volumes, (sources, targets) = np.bincount(labels, self._volume), self._sides
        while has_moved:
            has_moved = False
            for tile in np.unique(sources[labels[sources] != labels[targets]]).tolist():
                volumes[labels[tile]] -= self._volume[tile]
                gains = (
                    self._shared(labels, tile, volumes.size) - penalty[tile] * volumes
                )
                best_label = max(labels[self._touching[tile]], key=gains.__getitem__)
                if gains[best_label] > gains[labels[tile]] + 1e-9 and self._stays_whole(
                    labels, tile
                ):
                    labels[tile], has_moved = best_label, True
                volumes[labels[tile]] += self._volume[tile]
        return labels

    def _stays_whole(self, labels: np.ndarray, removed_tile: int) -> bool:
        """Return whether a tile has neighbours in its district and they all remain connected without it."""
        remaining = {
            tile
            for tile in self._touching[removed_tile]
            if labels[tile] == labels[removed_tile]
        }
        if not remaining:
            return False
        frontier = deque([remaining.pop()])
        visited = {removed_tile, *frontier}
        while frontier and remaining:
            for tile in self._touching[frontier.popleft()]:
                if tile not in visited and labels[tile] == labels[removed_tile]:
                    visited.add(tile)
                    remaining.discard(tile)
                    frontier.append(tile)
        return not remaining
