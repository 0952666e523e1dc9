"""Approximate sums of Euclidean distances to many weighted points without evaluating every pair.

In the far field, distance varies smoothly across a patch of points. The patch can then be replaced
by a fixed grid of weighted Chebyshev nodes, which preserves every distance sum up to an error that
decays geometrically with the grid's ``order`` (Fong and Darve, 2009).

Point arrays have two coordinate columns, followed by any number of weight columns.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
from numpy.polynomial import chebyshev

# Patches of up to this many points are cheaper to evaluate directly than to split.
_SMALL_PATCH_SIZE = 128

BoundingBox = tuple[float, float, float, float]


class Patch:
    """An array of points and its bounding ``box``: (min x, min y, max x, max y)."""

    def __init__(self, points: np.ndarray, order: int):
        self.points, self.order = points, order
        x, y = points[:, 0], points[:, 1]
        self.box = tuple(map(float, (x.min(), y.min(), x.max(), y.max())))
        self.sides = (self.box[2] - self.box[0], self.box[3] - self.box[1])

    def seen_from(self, box: BoundingBox) -> np.ndarray:
        """Return a reduced point array that approximates distance sums from anywhere in ``box``."""
        return np.concatenate(list(self._pieces(box)))

    def small_patches(self) -> Iterator["Patch"]:
        """Recursively split the points and yield spatially compact leaf patches."""
        if len(self.points) <= _SMALL_PATCH_SIZE:
            yield self
        else:
            for child in self._halves:
                yield from child.small_patches()

    def distance_sums(self, targets: "Patch") -> np.ndarray:
        """Return the weighted sum of distances to these points per target and weight column."""
        sources = self.seen_from(targets.box)
        dx = targets.points[:, :1] - sources[:, 0].copy()
        dy = targets.points[:, 1:2] - sources[:, 1].copy()
        dx *= dx
        dx += np.square(dy, out=dy)
        return np.sqrt(dx, out=dx) @ sources[:, 2:]

    def _pieces(self, box: BoundingBox) -> Iterator[np.ndarray]:
        gaps = (
            max(0.0, box[i] - self.box[i + 2], self.box[i] - box[i + 2]) for i in (0, 1)
        )
        if len(self.points) <= self.order**2:
            yield self.points
        elif math.hypot(*gaps) >= max(self.sides):
            yield self._stand_ins
        elif len(self.points) <= _SMALL_PATCH_SIZE:
            yield self.points
        else:
            for child in self._halves:
                yield from child._pieces(box)

    @cached_property
    def _halves(self) -> list["Patch"]:
        mid = len(self.points) // 2
        indices = np.argpartition(
            self.points[:, int(self.sides[1] > self.sides[0])], mid
        )
        return [
            Patch(self.points[half], self.order)
            for half in (indices[:mid], indices[mid:])
        ]

    @cached_property
    def _stand_ins(self) -> np.ndarray:
        (x, x_basis), (y, y_basis) = self._nodes(0), self._nodes(1)
        node_weights = [
            ((x_basis.T * weight) @ y_basis).ravel() for weight in self.points[:, 2:].T
        ]
        return np.column_stack(
            [np.repeat(x, self.order), np.tile(y, self.order), *node_weights]
        )

    def _nodes(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the Chebyshev nodes along ``axis`` and each point's interpolation weights."""
        radius = self.sides[axis] / 2
        midpoint = self.box[axis] + radius
        nodes = chebyshev.chebpts1(self.order)
        scaled = (self.points[:, axis] - midpoint) / (radius or 1.0)
        degree = self.order - 1
        products = (
            chebyshev.chebvander(scaled, degree) @ chebyshev.chebvander(nodes, degree).T
        )
        return midpoint + radius * nodes, (2 * products - 1) / self.order
