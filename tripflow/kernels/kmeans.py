"""Weighted 2D k-means with k-means++ initialisation (Arthur and Vassilvitskii, 2007)."""

import numpy as np
import pandas as pd

_RESTARTS = 4
_MAX_ITERATIONS = 50
_EXTRA_CENTROID_SPACING = 1e-3


def fit_centroids(points: pd.DataFrame, count: int) -> pd.DataFrame:
    """Fit `count` distinct centroids `x`, `y` to points with a `weight`. The result is independent of row order."""
    points = points.sort_values(["x", "y"])
    coords = points["x"].to_numpy() + 1j * points["y"].to_numpy()
    weights = points["weight"].to_numpy(float)
    if coords.size <= count:
        extra_centroids = coords[-1] + _EXTRA_CENTROID_SPACING * np.arange(
            1, count - coords.size + 1
        )
        centroids = np.concatenate([coords, extra_centroids])
    else:
        rng = np.random.default_rng(0)
        fits = [
            _refine_centroids(
                coords, weights, _init_centroids(coords, weights, count, rng)
            )
            for _ in range(_RESTARTS)
        ]
        centroids = min(
            fits,
            key=lambda fit: _weighted_squared_distances(coords, weights, fit).sum(),
        )
    return pd.DataFrame({"x": centroids.real, "y": centroids.imag})


def _weighted_squared_distances(
    coords: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return weights * np.abs(coords[:, None] - centroids).min(axis=1) ** 2


def _init_centroids(
    coords: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(coords, 1, p=weights / weights.sum())
    while centroids.size < count:
        costs = _weighted_squared_distances(coords, weights, centroids)
        centroids = np.append(centroids, rng.choice(coords, p=costs / costs.sum()))
    return centroids


def _refine_centroids(
    coords: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        labels = np.abs(coords[:, None] - centroids).argmin(axis=1)
        mass, x, y = (
            np.bincount(labels, weights * factor, centroids.size)
            for factor in (1, coords.real, coords.imag)
        )
        new_centroids = np.divide(
            x + 1j * y, mass, out=centroids.copy(), where=mass > 0
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids
