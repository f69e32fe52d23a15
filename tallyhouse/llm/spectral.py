"""Symmetric eigensolver using spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor ``U`` of ``A - sI`` has the same eigenvectors as ``A``, with eigenvalue +1 for
those above the shift ``s`` and -1 for those below. ``(U + I) / 2`` therefore projects onto the
upper invariant subspace. In a basis of that subspace and its complement, ``A`` decouples into two
smaller blocks, which are split recursively until they are diagonal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_SHIFT_ATTEMPTS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    The weights are optimal for singular values between ``lower_bound`` and 1, so six iterations
    suffice for any matrix that is nonsingular in double precision.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    while 1 - lower_bound > 8 * _EPSILON:
        gamma = (4 * (1 - lower_bound**2) / lower_bound**4) ** (1 / 3)
        root = math.sqrt(1 + gamma)
        a = root + math.sqrt(
            2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root)
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)]))
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _candidate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the diagonal's median, which tends to bisect the spectrum, then random inner points."""
    yield float(np.median(block.diagonal()))
    mean = block.diagonal().mean()
    # On each side of the mean, some eigenvalue lies at least this far away.
    radius = np.linalg.norm(block - mean * np.eye(len(block))) / len(block)
    yield from mean + radius * rng.uniform(-0.9, 0.9, _MAX_SHIFT_ATTEMPTS)


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases of two invariant subspaces. Retry if a shift hits an eigenvalue."""
    size, identity = len(block), np.eye(len(block))
    for shift in _candidate_shifts(block, rng):
        projector = (polar_factor(block - shift * identity) + identity) / 2
        rank = round(projector.trace())
        if 0 < rank < size:
            initial_basis, _ = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            )
            basis, _ = np.linalg.qr(projector @ initial_basis, "complete")
            upper, lower = basis[:, :rank], basis[:, rank:]
            if np.linalg.norm(lower.T @ block @ upper) <= tolerance:
                return [upper, lower]
    raise np.linalg.LinAlgError("No shift divides the spectrum")


def rounding_tolerance(matrix: np.ndarray) -> float:
    """Return the magnitude below which an eigenvalue or off-diagonal term is rounding error."""
    return 8 * _EPSILON * math.sqrt(len(matrix)) * float(np.linalg.norm(matrix))


def eigenpairs(
    matrix: np.ndarray, count: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues (default: all) and their unit eigenvectors.

    Eigenvalues are in descending order and eigenvectors are columns. Subspaces that contain only
    smaller eigenvalues are never split. Each vector's largest-magnitude entry is positive, and
    repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    count = len(matrix) if count is None else count
    tolerance = rounding_tolerance(matrix)
    rng = np.random.default_rng(0)
    values = []
    vectors = [np.empty((len(matrix), 0))]
    stack = [(matrix, np.eye(len(matrix)))]
    while stack and len(values) < count:
        block, basis = stack.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            values += list(block.diagonal())
            vectors.append(basis)
        else:
            subspaces = reversed(_split_spectrum(block, tolerance, rng))
            stack += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in subspaces
            ]
    order = np.argsort(np.negative(values), kind="stable")[:count]
    eigenvectors = np.hstack(vectors)[:, order]
    signs = [math.copysign(1, max(vector, key=abs)) for vector in eigenvectors.T]
    return np.take(values, order), eigenvectors * signs
