"""Maximum-weight rectangular assignment on one in-memory block (NumPy).

Shortest augmenting paths with row and column potentials (the Hungarian method
in the form of Jonker and Volgenant, 1987): every row (route) gets one distinct
column (driver), maximising the total weight. Runs inside a Spark task on one
depot or block; Spark decides which rows meet there.
"""

from __future__ import annotations

import numpy as np


class Infeasible(ValueError):
    """Some row cannot be given a distinct allowed column."""


def max_weight_assignment(weights: np.ndarray):
    """Solve ``max sum W[i, a[i]]`` with distinct ``a[i]``; ``-inf`` marks a forbidden cell.

    Returns ``(a, prices)``: the column of each row and a non-negative price per
    column such that ``W[i, j] - prices[j] <= W[i, a[i]] - prices[a[i]]`` for all
    allowed cells (the dual certificate of optimality).
    """
    w = np.asarray(weights, dtype=np.float64)
    m, n = w.shape
    if m == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(n)
    if m > n:
        raise Infeasible(f"{m} rows but only {n} columns")
    cost = -w
    inf = np.inf
    u = np.zeros(m + 1)
    v = np.zeros(n + 1)
    owner = np.zeros(n + 1, dtype=np.int64)   # owner[j]: 1-based row holding column j
    way = np.zeros(n + 1, dtype=np.int64)
    for i in range(1, m + 1):
        owner[0] = i
        j0 = 0
        minv = np.full(n + 1, inf)
        used = np.zeros(n + 1, dtype=bool)
        while True:
            used[j0] = True
            i0 = owner[j0]
            free = ~used
            cur = np.empty(n + 1)
            cur[0] = inf
            cur[1:] = cost[i0 - 1] - u[i0] - v[1:]
            better = free & (cur < minv)
            minv[better] = cur[better]
            way[better] = j0
            masked = np.where(free, minv, inf)
            j1 = int(np.argmin(masked))
            delta = masked[j1]
            if not np.isfinite(delta):
                raise Infeasible(f"row {i - 1} has no augmenting path")
            held = np.nonzero(used)[0]
            u[owner[held]] += delta
            v[held] -= delta
            minv[free] -= delta
            j0 = j1
            if owner[j0] == 0:
                break
        while j0:
            j1 = way[j0]
            owner[j0] = owner[j1]
            j0 = j1
    rows = np.full(m, -1, dtype=np.int64)
    cols = np.nonzero(owner[1:])[0]
    rows[owner[cols + 1] - 1] = cols
    prices = np.maximum(-v[1:], 0.0)
    return rows, prices


def top_candidates(w: np.ndarray, k: int) -> np.ndarray:
    """Columns that are among the ``k`` best of at least one row.

    Some optimal assignment uses only these: a row held by another column can
    always swap to one of its ``k`` best, as at most ``k - 1`` are taken.
    """
    m, n = w.shape
    if n <= k or m == 0:
        return np.arange(n)
    part = np.argpartition(-w, k - 1, axis=1)[:, :k]
    return np.unique(part.ravel())


def match_weights(s, b, safety, t, danger, prefer_low_km: bool = False,
                  danger_threshold: float = 70.0) -> np.ndarray:
    """Compatibility of every (route, driver): routes on axis 0, drivers on axis 1.

    Same operation order as the Spark expression so both give identical doubles.
    """
    s = np.asarray(s, dtype=np.float64)[None, :]
    b = np.asarray(b, dtype=np.float64)[None, :]
    safety = np.asarray(safety, dtype=np.float64)[None, :]
    t = np.asarray(t, dtype=np.float64)[:, None]
    danger = np.asarray(danger, dtype=np.float64)[:, None]
    km_term = -b / 1000.0 if prefer_low_km else b / 1000.0
    w = 100.0 - np.abs(s - t)
    w = w + np.where(s >= t, 10.0, -20.0)
    w = w - km_term
    w = w + np.where(danger > danger_threshold, 0.2 * safety, 0.0)
    return w
