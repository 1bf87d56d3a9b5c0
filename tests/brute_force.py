"""Brute-force reference implementations used to verify the library's results."""

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd

from tests.compare import run_sql
from tripflow.crosscheck import with_shared_ctes
from tripflow.functions.geohash import ALPHABET


def term(data_dir: str, cte_name: str) -> pd.DataFrame:
    """Evaluate a CTE from the cross-check SQL, such as `journeys`, in DuckDB."""
    return run_sql(data_dir, with_shared_ctes(f"SELECT * FROM {cte_name}")).to_pandas()


def encode_geohash(
    position: tuple[float, float], precision: int
) -> tuple[str, tuple[float, float]]:
    """Return the geohash and cell centre of a (lon, lat) position, bisecting one bit at a time."""
    ranges = [[-180.0, 180.0], [-90.0, 90.0]]
    bits = ""
    for index in range(5 * precision):
        bounds = ranges[index % 2]
        in_upper_half = position[index % 2] >= sum(bounds) / 2
        bounds[0 if in_upper_half else 1] = sum(bounds) / 2
        bits += str(int(in_upper_half))
    geohash = "".join(
        ALPHABET[int(bits[start : start + 5], 2)] for start in range(0, len(bits), 5)
    )
    return geohash, (sum(ranges[0]) / 2, sum(ranges[1]) / 2)


def max_matching_size(edges: Iterable[tuple]) -> int:
    """Return the size of a maximum bipartite matching, computed with augmenting paths."""
    neighbours, left_by_right = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)

    def try_augment(left: object, visited: set) -> bool:
        for right in neighbours[left]:
            if right not in visited:
                visited.add(right)
                if right not in left_by_right or try_augment(
                    left_by_right[right], visited
                ):
                    left_by_right[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in list(neighbours))
