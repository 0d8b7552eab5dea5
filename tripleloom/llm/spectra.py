"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding ``v vᵀ`` moves each eigenvalue to a root of the *secular equation*. Eigenvalues that ``v``
does not affect are skipped, or *deflated* (Bunch, Nielsen and Sorensen, "Rank-One Modification of
the Symmetric Eigenproblem", 1978). The eigenvectors stay orthogonal because ``v`` is reconstructed
from the computed roots (Gu and Eisenstat, "A Stable and Efficient Algorithm for the Rank-One
Modification of the Symmetric Eigenproblem", 1994).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps
# Roots converge in under ten iterations. Even pure bisection reaches double precision by this cap.
_MAX_ITERATIONS = 200


@dataclass
class Spectrum:
    """The ``count`` and ``mean`` of a set of vectors, and the eigenpairs of their centred scatter.

    ``values`` holds the eigenvalues in ascending order, and ``axes`` the eigenvectors as columns.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, vectors: np.ndarray) -> None:
        """Add the rows of a matrix, centring them before any products are computed.

        If there are more rows than dimensions, QR decomposition first reduces them to one row per
        dimension. This preserves their scatter and avoids the extra updates.
        """
        mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
        centred = vectors - mean
        update_vectors = (
            np.linalg.qr(centred, mode="r") if len(centred) > len(mean) else centred
        )
        self._absorb(len(vectors), mean, update_vectors)

    def combine(self, other: Spectrum) -> None:
        """Merge another spectrum into this one, with one rank-one update per eigenpair."""
        self._absorb(other.count, other.mean, (other.axes * np.sqrt(other.values)).T)

    def update(self, vector: np.ndarray) -> None:
        """Add the outer product of a vector with itself to the scatter matrix."""
        weights = vector @ self.axes
        norm = np.linalg.norm(weights)
        scale = max(self.values[-1], norm**2)
        tolerance = 8 * _EPSILON * scale
        self._deflate_equal_values(weights, tolerance)
        active = np.flatnonzero(np.abs(weights) * norm > tolerance)
        if len(active):
            values, rotation = _solve_rank_one_update(
                self.values[active] / scale, weights[active] / scale**0.5
            )
            self.values[active], self.axes[:, active] = (
                values * scale,
                self.axes[:, active] @ rotation,
            )
            order = np.argsort(self.values, kind="stable")
            self.values, self.axes = self.values[order], self.axes[:, order]

    def _absorb(self, count: int, mean: np.ndarray, update_vectors: np.ndarray) -> None:
        """Add another set's scatter, plus a correction term for the difference in means."""
        total = self.count + count
        mean_delta = mean - self.mean
        for vector in (
            *update_vectors,
            mean_delta * np.sqrt(self.count * count / total),
        ):
            self.update(vector)
        self.count, self.mean = total, self.mean + mean_delta * (count / total)

    def _deflate_equal_values(self, weights: np.ndarray, tolerance: float) -> None:
        """Zero all but the last weight in each tied eigenvalue group by Householder reflection."""
        is_tied = np.concatenate([[False], np.diff(self.values) <= tolerance, [False]])
        for first, last in np.flatnonzero(np.diff(is_tied)).reshape(-1, 2):
            group_weights = weights[first : last + 1]
            axes = self.axes[:, first : last + 1]
            if signed_norm := np.copysign(
                np.linalg.norm(group_weights), group_weights[-1]
            ):
                normal = group_weights / signed_norm
                normal[-1] += 1
                axes -= np.outer(axes @ normal, normal / normal[-1])
                group_weights[:-1], group_weights[-1] = 0, -signed_norm


def _solve_rank_one_update(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of ``diag(poles) + weights weightsᵀ``, assuming full deflation."""
    origins, offsets = solve_secular_equation(poles, weights**2)
    distances = (origins[:, None] - poles) + offsets[:, None]
    gaps = poles[:, None] - poles + np.eye(len(poles))
    corrected_weights = np.copysign(np.sqrt(np.prod(distances / gaps, axis=0)), weights)
    vectors = (corrected_weights / distances).T
    return origins + offsets, vectors / np.linalg.norm(vectors, axis=0)


def solve_secular_equation(
    poles: np.ndarray, sq_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the roots of ``1 + sum(sq_weights / (poles - x))`` as nearest poles and offsets.

    The poles are in ascending order, with one root above each. Each iteration approximates the sums
    over the poles below and above a root by one pole each, and solves the resulting quadratic (Li,
    "Solving Secular Equations Stably and Efficiently", 1993). It falls back to bisection when the
    solution lies outside the root's bracket.
    """
    next_poles = np.append(poles[1:], poles[-1] + 3 * sq_weights.sum())
    half_gaps = (next_poles - poles) / 2
    in_lower_half = (
        1 + (sq_weights / (poles - poles[:, None] - half_gaps[:, None])).sum(axis=1)
        >= 0
    )
    origins = np.where(in_lower_half, poles, next_poles)
    shifted_poles = poles - origins[:, None]
    left = poles - origins
    right = next_poles - origins
    offsets = np.where(in_lower_half, half_gaps, -half_gaps)
    lower = np.minimum(offsets, 0)
    upper = np.maximum(offsets, 0)
    is_below = np.tri(len(poles))
    for _ in range(_MAX_ITERATIONS):
        inverses = 1 / (shifted_poles - offsets[:, None])
        residual = 1 + inverses @ sq_weights
        unconverged = np.abs(residual) > 16 * _EPSILON * (
            1 + np.abs(inverses) @ sq_weights
        )
        if not unconverged.any():
            break
        lower = np.where(residual < 0, offsets, lower)
        upper = np.where(residual > 0, offsets, upper)
        squares = inverses**2
        squares_below = squares * is_below
        term_left = (left - offsets) * (squares_below @ sq_weights)
        term_right = (right - offsets) * ((squares - squares_below) @ sq_weights)
        coeff_left = (left - offsets) * term_left
        coeff_right = (right - offsets) * term_right
        a = residual - term_left - term_right
        b = a * (left + right) + coeff_left + coeff_right
        c = coeff_left * right + coeff_right * left
        sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        guess = np.where((lower < guess) & (guess < upper), guess, (lower + upper) / 2)
        offsets = np.where(unconverged, guess, offsets)
    return origins, offsets
