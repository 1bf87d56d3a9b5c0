"""Find pairs of same-day trips that one vehicle can serve consecutively, in batches to limit memory use."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

_PAIR_BATCH_SIZE = 1 << 16
# Offset in seconds between consecutive days on a shared time axis. It exceeds the length of any day.
_DAY_STRIDE = 1 << 17
_ROUNDING_MARGIN_SECONDS = 1e-3


class SuccessorGraph:
    """Bipartite graph from each trip (`left`) to its feasible successors (`right`), identified by row index.

    `trips` must be sorted by `day`, a small integer, and by the departure `second` within that day. Each trip also has
    `free_at` (in seconds), `origin_lon`, `origin_lat`, `destination_lon` and `destination_lat`.
    """

    def __init__(self, trips: pd.DataFrame, seconds_per_radian: float, max_wait: int):
        self._pace = seconds_per_radian
        self._second, self._free_at = (
            trips[name].to_numpy(float) for name in ("second", "free_at")
        )
        self._origin, self._destination = (
            _to_unit_vectors(trips, endpoint) for endpoint in ("origin", "destination")
        )
        day_offsets = trips["day"].to_numpy(float) * _DAY_STRIDE
        earliest = np.maximum(self._second + 1, np.ceil(self._free_at))
        latest = np.floor(self._free_at + max_wait)
        self._first, self._stop = (
            np.searchsorted(
                day_offsets + self._second,
                day_offsets + np.minimum(second, _DAY_STRIDE),
            )
            for second in (earliest, latest + 1)
        )

    def few_per_node(
        self,
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        count: int,
        rng: np.random.Generator,
    ) -> pd.DataFrame:
        """Sample up to `count` edges from each of `left_nodes` to `right_nodes`. Both must be sorted ascending.

        Samples are evenly spaced over each node's edges and ranked by `choice`, earliest departure first.
        """
        batches = [np.empty((3, 0), np.int32)]
        for left, right in self._edges(left_nodes, right_nodes):
            starts = np.flatnonzero(np.diff(left, prepend=-1))
            degrees = np.diff(starts, append=left.size)
            sizes = np.minimum(degrees, count)
            choices = _concat_ranges(0, sizes)
            offsets = (
                choices * degrees.repeat(sizes) + rng.integers(degrees).repeat(sizes)
            ) // sizes.repeat(sizes)
            indices = starts.repeat(sizes) + offsets
            batches.append(np.array([left[indices], right[indices], choices], np.int32))
        return pd.DataFrame(
            np.concatenate(batches, axis=1).T, columns=["left", "right", "choice"]
        )

    def _edges(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all edges in ascending order, in batches that never split a left node's edges."""
        first, stop = (
            np.searchsorted(right_nodes, bound[left_nodes])
            for bound in (self._first, self._stop)
        )
        sizes = np.maximum(stop - first, 0)
        seconds = self._second[right_nodes]
        origins = [axis[right_nodes] for axis in self._origin]
        splits = np.flatnonzero(np.diff(sizes.cumsum() // _PAIR_BATCH_SIZE)) + 1
        for sources, starts, lengths in zip(
            *(np.split(values, splits) for values in (left_nodes, first, sizes))
        ):
            candidates = _concat_ranges(starts, lengths)
            departures = seconds.take(candidates)
            free_at = self._free_at[sources].repeat(lengths)
            axes = zip(self._destination, origins)
            sq_chords = sum(
                (dst.take(candidates) - src[sources].repeat(lengths)) ** 2
                for src, dst in axes
            )
            # Chord length is a lower bound on great-circle distance, so it prunes most pairs cheaply.
            nearby = np.flatnonzero(
                sq_chords * self._pace**2
                <= (departures - free_at + _ROUNDING_MARGIN_SECONDS) ** 2
            )
            travel_seconds = (
                2
                * self._pace
                * np.arcsin(np.minimum(np.sqrt(sq_chords[nearby]) / 2, 1))
            )
            feasible = nearby[free_at[nearby] + travel_seconds <= departures[nearby]]
            yield sources.repeat(lengths)[feasible], right_nodes[candidates[feasible]]


def _to_unit_vectors(trips: pd.DataFrame, endpoint: str) -> list[np.ndarray]:
    lon, lat = (
        np.radians(trips[f"{endpoint}_{axis}"].to_numpy()) for axis in ("lon", "lat")
    )
    return [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - lengths.cumsum(), lengths
    )
