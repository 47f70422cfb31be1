"""Exact nearest centres for many centres, with most of them skipped."""

from __future__ import annotations

import numpy as np

#: Neighbours listed for each centre; a point that needs more is compared with all centres.
NEIGHBOURS = 64
#: Distances held at a time.
BLOCK = 1 << 20
#: Far above the rounding errors of distances, so that no centre is skipped because of them.
MARGIN = 1 + 1e-9


def square_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the last axes of ``x`` and ``y``, summed coordinate by coordinate."""
    diff = x[..., 0] - y[..., 0]
    total = diff * diff
    for i in range(1, x.shape[-1]):
        diff = x[..., i] - y[..., i]
        total = total + diff * diff
    return total


class NearCenters:
    """Finds the nearest of many centres by walking from a pivot to its neighbours.

    A few of the centres are pivots, and every point starts at its nearest one.
    By the triangle inequality, a centre farther from the pivot than the point's
    distances to the pivot and to the best centre so far together can't be nearer.
    The pivot's neighbours are tried in order of distance until that holds. Equal
    distances go to the centre that comes first.
    """

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        k = len(centers)
        self.pivots = centers[:: max(int(k**0.5) // 2, 1)]
        width = min(NEIGHBOURS, k)
        near, gaps = [], []
        for block in np.array_split(self.pivots, -(-len(self.pivots) * k // BLOCK)):
            between = square_distances(block[:, None], centers[None])
            order = np.argsort(between, axis=1)[:, :width]
            near.append(order)
            gaps.append(np.sqrt(np.take_along_axis(between, order, 1)))
        self.near, self.gaps = np.concatenate(near), np.concatenate(gaps)

    def find(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Each point's nearest centre, the squared distance to it, and how many distances that took."""
        to_pivots = square_distances(x[:, None], self.pivots[None])
        pivot = to_pivots.argmin(axis=1)
        from_pivot = np.sqrt(to_pivots[np.arange(len(x)), pivot])
        best = self.near[pivot, 0]
        least = square_distances(x, self.centers[best])
        tried = to_pivots.size + len(x)
        left = np.arange(len(x))
        for step in range(1, self.near.shape[1]):
            left = left[self.gaps[pivot[left], step] <= (from_pivot[left] + np.sqrt(least[left])) * MARGIN]
            if not len(left):
                return best, least, tried
            center = self.near[pivot[left], step]
            distance = square_distances(x[left], self.centers[center])
            nearer = (distance < least[left]) | ((distance == least[left]) & (center < best[left]))
            best[left[nearer]], least[left[nearer]] = center[nearer], distance[nearer]
            tried += len(left)
        if self.near.shape[1] < len(self.centers):
            for rows in np.array_split(left, -(-len(left) * len(self.centers) // BLOCK)):
                distances = square_distances(x[rows][:, None], self.centers[None])
                best[rows] = distances.argmin(axis=1)
                least[rows] = distances.min(axis=1)
                tried += distances.size
        return best, least, tried
