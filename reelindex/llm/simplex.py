"""Bounds on Euclidean distances from the n-simplex projection.

The distances among n pivots define a base simplex in n - 1 dimensions. A vector's distances to the pivots define an
*apex* above that base: n coordinates, the last of which is its altitude. The distance between two apexes is a lower
bound on the distance between their vectors, and reflecting one apex across the base gives an upper bound. See Connor,
Vadicamo and Rabitti, "High-Dimensional Simplexes for Supermetric Search" (2017).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Minimum ratio of a pivot's altitude to its apex norm. Pivots below it would only add rounding error.
_MIN_STEEPNESS = 0.01
# Three squared distances below this limit can be summed without int64 overflow.
_MAX_SAFE_DISTANCE = 2**61


def exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """Cast integer vectors to int64, or to Python integers if their squared distances could overflow."""
    max_abs = max(
        max(int(array.max(initial=0)), -int(array.min(initial=0))) for array in arrays
    )
    fits_int64 = arrays[0].shape[-1] * (2 * max_abs) ** 2 < _MAX_SAFE_DISTANCE
    return [
        array.astype(np.int64 if fits_int64 else object, copy=False) for array in arrays
    ]


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row to the matching row of ``others``, or to a single vector."""
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)


@dataclass(frozen=True)
class Simplex:
    """A simplex over integer ``pivots``. The first is the origin, and ``base`` holds the coordinates of the rest."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def over(cls, pivots: np.ndarray) -> "Simplex":
        """Build a simplex by adding each pivot's apex as the next vertex, skipping pivots that add no dimension."""
        simplex = cls(pivots[:1], np.empty((0, 0)))
        for pivot in pivots[1:]:
            [apex] = simplex.apexes(pivot[None])
            if apex[-1] > _MIN_STEEPNESS * np.linalg.norm(apex):
                base = np.vstack([np.pad(simplex.base, ((0, 0), (0, 1))), apex])
                # Very unequal edge lengths can make the base numerically singular, which no error margin covers.
                if np.isfinite(np.linalg.cond(base)):
                    simplex = cls(np.vstack([simplex.pivots, pivot]), base)
        return simplex

    @classmethod
    def spanning(cls, sample: np.ndarray, n_pivots: int) -> "Simplex":
        """Build a simplex with pivots at the sample mean and along the sample's principal axes.

        Cluster centroids lie near such a base, and a lower altitude gives tighter bounds.
        """
        mean = sample.mean(axis=0)
        deviations = sample - mean
        axes = np.linalg.eigh(deviations.T @ deviations).eigenvectors.T[::-1][
            : n_pivots - 1
        ]
        # Edges this long stay nearly orthogonal when their endpoints are rounded to integers.
        edge_length = max(np.abs(deviations).max(), sample.shape[1])
        return cls.over(
            np.vstack([mean, mean + edge_length * axes])
            .clip(-(2**62), 2**62)
            .astype(np.int64)
        )

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's apex using only its distances to the pivots."""
        vectors, pivots = exact(vectors, self.pivots)
        pivot_distances = np.column_stack(
            [squared_distances(vectors, pivot) for pivot in pivots]
        )
        doubled_dot_products = (
            pivot_distances[:, :1]
            + squared_distances(pivots[1:], pivots[0])
            - pivot_distances[:, 1:]
        )
        projections = np.linalg.solve(
            self.base, doubled_dot_products.T.astype(float) / 2
        ).T
        squared_altitudes = pivot_distances[:, 0].astype(float) - np.square(
            projections
        ).sum(axis=1)
        return np.column_stack([projections, np.sqrt(squared_altitudes.clip(min=0))])

    def bounds(
        self, apexes: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise squared distances, each of shape (apexes, others)."""
        squared_norm_sums = np.square(apexes).sum(axis=1)[:, None] + np.square(
            others
        ).sum(axis=1)
        midpoint = squared_norm_sums - 2 * apexes[:, :-1] @ others[:, :-1].T
        margin = (
            2 * np.outer(apexes[:, -1], others[:, -1])
            + self._rounding_error * squared_norm_sums
        )
        return midpoint - margin, midpoint + margin

    @cached_property
    def _rounding_error(self) -> float:
        """Relative error margin. An altitude is the square root of a difference, so it may lose half its precision."""
        condition_number = np.linalg.cond(self.base) if len(self.base) else 1
        return 16 * condition_number * np.sqrt(len(self.pivots) * np.finfo(float).eps)
