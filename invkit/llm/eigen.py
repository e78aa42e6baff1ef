"""The largest eigenvalues of a symmetric matrix by contour integration.

The spectrum is cut into intervals of a few eigenvalues each. For each one, a
circle around it is followed in the complex plane: the sum of solved, shifted
systems over the circle's points projects random vectors onto the eigenvectors
inside (quadrature of the resolvent). A Rayleigh-Ritz step extracts them.
Inertia, the number of eigenvalues above a shift, is known from the signs of a
factorisation; it places the cuts in gaps and tells when none is missed.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues that one contour is meant to hold; a cluster closer than the cuts can tell may hold more.
PER_CONTOUR = 8
#: Points on the upper half of a contour. The lower half mirrors them.
POINTS = 8
#: Rounds of projection after which a contour counts as failed.
ROUNDS = 60


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


class _Inertia:
    """How many eigenvalues of a matrix lie above a shift."""

    def __init__(self, matrix: np.ndarray) -> None:
        diagonal, beside = _tridiagonal(matrix)
        self._rows = list(zip(diagonal.tolist(), [0.0, *(beside ** 2).tolist()]))
        reach = np.abs(np.r_[0, beside]) + np.abs(np.r_[beside, 0])
        self.low, self.high = float((diagonal - reach).min()), float((diagonal + reach).max())
        self._least = np.finfo(float).tiny / np.finfo(float).eps

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for diagonal, square in self._rows:
            pivot = diagonal - shift - square / pivot
            if abs(pivot) < self._least:
                pivot = -self._least
            count += pivot > 0
        return count

    def gap(self, low: float, high: float) -> float | None:
        """A shift near the middle of an interval with no eigenvalue close by."""
        n = len(self._rows) + 2
        for i in sorted(range(1, n), key=lambda i: abs(2 * i - n)):
            shift, beside = low + (high - low) * i / n, (high - low) / n / 4
            if self.above(shift - beside) == self.above(shift + beside):
                return shift
        return None

    def around(self, low: float, high: float) -> tuple[float, float]:
        """The interval with its ends moved to the middle of the gaps that they lie in."""
        ends = []
        for end in (low, high):
            rank, limits = self.above(end), []
            for stop in (self.low - 1, self.high + 1):
                near, far = end, stop
                for _ in range(50):
                    middle = (near + far) / 2
                    near, far = (middle, far) if self.above(middle) == rank else (near, middle)
                limits.append(near)
            ends.append(sum(limits) / 2)
        return ends[0], ends[1]


def _inside(matrix: np.ndarray, low: float, high: float, count: int, exact: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their vectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    shifted = (centre + radius * turns)[:, None, None] * np.eye(size) - matrix
    some = np.random.default_rng(seed).standard_normal((size, min(size, 2 * count + 8)))
    for _ in range(ROUNDS):
        solved = np.linalg.solve(shifted, np.broadcast_to(some, (POINTS, *some.shape)))
        basis = np.linalg.qr((radius * turns[:, None, None] * solved).real.mean(axis=0))[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        some = basis @ mixed
        left = np.linalg.norm(matrix @ some - some * values, axis=0)
        found = (values > low) & (values < high) & (left <= exact)
        if found.sum() == count:
            return values[found], some[:, found]
    raise ArithmeticError(f"found {found.sum()} of {count} eigenvalues between {low} and {high}")


def largest(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues in falling order, and their unit eigenvectors as columns.

    Eigenvalues that rounding could have made from zero are left out, so a
    matrix of low rank gives fewer.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).max()) if size else 0.0
    if not scale:
        return np.empty(0), np.empty((size, 0))
    matrix = (matrix + matrix.T) / (2 * scale)
    inertia = _Inertia(matrix)
    margin = 1e-6 * (inertia.high - inertia.low) + 1e-12
    exact = 40 * size * np.finfo(float).eps * max(abs(inertia.low), inertia.high)
    least = 4 * exact
    wanted = min(most, inertia.above(least))
    values, vectors = [np.empty(0)], [np.empty((size, 0))]
    slices = [(least, inertia.high + margin)]
    while slices and sum(map(len, values)) < wanted:
        low, high = slices.pop()
        count = inertia.above(low) - inertia.above(high)
        cut = inertia.gap(low, high) if count > PER_CONTOUR and high - low > 100 * exact else None
        if cut is not None:
            slices += [(low, cut), (cut, high)]
        elif count:
            some, theirs = _inside(matrix, *inertia.around(low, high), count, exact, len(values))
            values.append(some)
            vectors.append(theirs)
    # Vectors of different contours are made orthogonal to each other to the last digit.
    basis = np.linalg.qr(np.concatenate(vectors, axis=1))[0]
    ritz, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-ritz)[:wanted]
    return ritz[order] * scale, basis @ mixed[:, order]
