"""The assignment step of ball k-means (Xia et al., "A fast adaptive k-means with no bounds", 2020), in exact integers.

A centroid and the points previously assigned to it form a *ball*. By the triangle inequality, another centroid can be
at least as close to one of those points only if half the distance between the two centroids is at most the point's
distance to its own. Centroids that meet this condition at the ball's radius are its *neighbours*. The half distances
divide the ball into rings: a point in the *core* keeps its assignment, and a point in ring k can only be reassigned to
one of the k nearest neighbours.
"""

import numpy as np

#: Integer dot products below this limit are exact in float64, where matrix multiplication is much faster.
_FLOAT64_EXACT_INT_LIMIT = 2**53


class BallSearch:
    """Nearest-centroid search over codebook ``entries``, by squared Euclidean distance with ties to the lower index."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._norms = (entries**2).sum(axis=1)
        sq_distances = self._norms[:, None] + self._norms - 2 * entries @ entries.T
        self._by_gap = np.argsort(sq_distances, axis=1, kind="stable")
        #: Per centroid, the squared radius at which each other centroid becomes a candidate, nearest first.
        self._ring_starts = -(
            np.take_along_axis(sq_distances, self._by_gap, axis=1) // -4
        )

    def errors(self, points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        return ((points - self.entries[assignments]) ** 2).sum(axis=1)

    def rings(self, points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return each point's ring index within its assigned ball. Ring 0 is the stable core."""
        distances = self.errors(points, assignments)
        rings = np.zeros(len(points), np.int64)
        for members in _group_indices_by_key(assignments):
            ring_starts = self._ring_starts[assignments[members[0]]]
            member_distances = distances[members]
            boundaries = ring_starts[
                1 : ring_starts.searchsorted(member_distances.max(), "right")
            ]
            rings[members] = boundaries.searchsorted(member_distances, "right")
        return rings

    def nearest(self, points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. The initial ``assignments`` affect only the speed."""
        rings = self.rings(points, assignments)
        nearest = assignments.copy()
        max_abs = int(max(np.abs(points).max(initial=0), np.abs(self.entries).max()))
        dtype = (
            np.float64
            if 3 * points.shape[1] * max_abs**2 < _FLOAT64_EXACT_INT_LIMIT
            else np.int64
        )
        points, doubled_entries, norms = (
            values.astype(dtype) for values in (points, 2 * self.entries, self._norms)
        )

        # Bucket each ball's rings by power of two, so that each bucket takes a single matrix multiplication.
        active = np.flatnonzero(rings)
        for bucket in _group_indices_by_key(
            np.frexp(rings[active])[1] * len(self.entries) + assignments[active]
        ):
            members = active[bucket]
            candidates = np.sort(
                self._by_gap[assignments[members[0]], : rings[members].max() + 1]
            )
            nearest[members] = candidates[
                (
                    norms[candidates] - points[members] @ doubled_entries[candidates].T
                ).argmin(axis=1)
            ]
        return nearest


def _group_indices_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Return one array of indices per distinct key."""
    order = np.argsort(keys)
    return (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []
    )
