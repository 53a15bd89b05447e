"""Batched solver for small L1-regularized regressions, using proximal coordinate descent.

Each problem minimizes ``x'Gx - 2b'x + 2t|x|_1`` for a positive definite G. Coordinate sweeps
identify the active set of nonzero coefficients. Sweeps alone converge slowly when G is nearly
singular, as for a user with a single rating, so each is followed by exact solves on the active set.
"""

import numpy as np

_TOLERANCE = 1e-7

# Each sweep improves the sign pattern, so few are needed. The cap guards against rounding errors.
_MAX_SWEEPS = 200


def minimize(
    grams: np.ndarray, targets: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Solve a batch of problems given stacked G, b and t. Inactive coefficients are exactly zero."""
    solutions = np.zeros(targets.shape)
    unconverged = np.arange(len(targets))
    for _ in range(_MAX_SWEEPS):
        problem = (
            grams[unconverged],
            targets[unconverged],
            thresholds[unconverged, None],
        )
        warm_start = _sweep(*problem, solutions[unconverged])
        solutions[unconverged] = refined = _solve_active_set(*problem, warm_start)
        unconverged = unconverged[~_is_optimal(*problem, refined)]
        if not len(unconverged):
            break
    return solutions


def _sweep(
    grams: np.ndarray, targets: np.ndarray, thresholds: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Run one coordinate descent pass with soft thresholding, updating ``x`` in place."""
    for k in range(x.shape[1]):
        x[:, k] = 0
        residual = targets[:, k] - np.einsum("mj,mj->m", grams[:, k], x)
        x[:, k] = (
            residual - residual.clip(-thresholds[:, 0], thresholds[:, 0])
        ) / grams[:, k, k]
    return x


def _solve_active_set(
    grams: np.ndarray, targets: np.ndarray, thresholds: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Step towards the optimum for the current signs, dropping coefficients that reach zero."""
    pending = np.arange(len(x))
    while len(pending):
        current = x[pending]
        signs, is_active = np.sign(current), current != 0
        system = np.where(
            is_active[:, None] & is_active[..., None],
            grams[pending],
            np.eye(x.shape[1]),
        )
        rhs = np.where(is_active, targets[pending] - thresholds[pending] * signs, 0)
        optimum = np.linalg.solve(system, rhs[..., None])[..., 0]
        crosses_zero = optimum * signs < 0
        max_steps = np.divide(
            current, current - optimum, out=np.ones(current.shape), where=crosses_zero
        )
        step = max_steps.min(axis=1, keepdims=True)
        x[pending] = np.where(
            crosses_zero & (max_steps == step), 0, current + step * (optimum - current)
        )
        pending = pending[crosses_zero.any(axis=1)]
    return x


def _is_optimal(
    grams: np.ndarray, targets: np.ndarray, thresholds: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Check the KKT condition ``|b - Gx| <= t`` on each problem's zero coefficients."""
    residuals = targets - np.einsum("mij,mj->mi", grams, x)
    tolerance = _TOLERANCE * np.abs(targets).max(axis=1, keepdims=True)
    return ((x != 0) | (np.abs(residuals) <= thresholds + tolerance)).all(axis=1)
