"""Batched ridge regression over the ratings within a single task.

Each *entity* (a user or a movie) gets the factor vector that best fits its ratings, given the fixed
factors of the other side. A *cell* is one user-movie pair of the rating matrix, summarized by the
count, sum and sum of squares of its ratings.

An entity's *normal equations* are stored as one flat row: the upper triangle of its Gram matrix,
its right-hand side, its sum of squared ratings and its rating count. Rows from disjoint sets of
cells are additive, which lets Spark split a hot key across many tasks.
"""

import math
from collections.abc import Iterator

import numpy as np

MAX_VALUES_PER_BATCH = 1 << 18


def equations_width(rank: int) -> int:
    """Return the length of one flattened row of normal equations."""
    return rank * (rank + 3) // 2 + 2


def build_normal_equations(
    entity_ids: np.ndarray,
    factor_idx: np.ndarray,
    cells: np.ndarray,
    factors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct entity ids and their normal equations in bounded batches.

    The first three arguments have one entry per cell and must be sorted by entity id.
    ``factor_idx`` holds each cell's row index into the fixed ``factors``.
    """
    triu_idx = np.flatnonzero(np.tri(factors.shape[1]).T)
    for ids, design, target, totals in _iter_padded_batches(
        entity_ids, factor_idx, cells, factors
    ):
        gram = (design.mT @ design).reshape(len(ids), -1).take(triu_idx, axis=1)
        rhs = (design.mT @ target)[..., 0]
        yield ids, np.column_stack([gram, rhs, totals[:, 2], totals[:, 0]])


def solve_normal_equations(equations: np.ndarray, reg: float) -> tuple[np.ndarray, ...]:
    """Return each entity's fitted factor vector, squared error and regularization penalty.

    Each rating adds ``reg`` times the squared norms of its user and movie factors to the penalty.
    """
    rank = (math.isqrt(8 * equations.shape[1] - 7) - 3) // 2
    rows, columns = np.triu_indices(rank)
    gram_idx = np.empty((rank, rank), dtype=np.intp)
    gram_idx[rows, columns] = gram_idx[columns, rows] = np.arange(len(rows))
    gram = equations.take(gram_idx, axis=1)
    rhs = equations[:, len(rows) : -2]
    sum_squares = equations[:, -2]
    counts = equations[:, -1]

    fixed_side_penalty = reg * np.trace(gram, axis1=1, axis2=2)
    factors = _solve_ridge(gram, rhs[..., None], reg * counts)[..., 0]
    entity_penalty = reg * counts * np.vecdot(factors, factors)
    squared_error = np.maximum(
        sum_squares - np.vecdot(factors, rhs) - entity_penalty, 0.0
    )
    return factors, squared_error, entity_penalty + fixed_side_penalty


def solve_factors(
    entity_ids: np.ndarray,
    factor_idx: np.ndarray,
    cells: np.ndarray,
    factors: np.ndarray,
    reg: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct entity ids and their fitted factor vectors in bounded batches.

    Inputs are as for :func:`build_normal_equations`, but must include every cell of each entity.
    """
    for ids, design, target, totals in _iter_padded_batches(
        entity_ids, factor_idx, cells, factors
    ):
        ridge = reg * totals[:, 0]
        if design.shape[1] < factors.shape[1]:
            # With fewer cells than dimensions, the dual system is smaller than the primal.
            solution = design.mT @ _solve_ridge(design @ design.mT, target, ridge)
        else:
            solution = _solve_ridge(design.mT @ design, design.mT @ target, ridge)
        yield ids, solution[..., 0]


def _iter_padded_batches(
    entity_ids: np.ndarray,
    factor_idx: np.ndarray,
    cells: np.ndarray,
    factors: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of entity ids with their weighted design matrices, targets and cell totals.

    Entities are bucketed by cell count and zero-padded to a common shape, so each batch can be
    processed in one NumPy call.
    """
    if not len(entity_ids):
        return
    rank = factors.shape[1]
    starts = np.flatnonzero(np.append(True, entity_ids[1:] != entity_ids[:-1]))
    sizes = np.diff(starts, append=len(entity_ids))
    totals = np.add.reduceat(cells, starts)
    weights = np.sqrt(cells[:, 0])
    targets = cells[:, 1] / weights
    size_buckets = np.ceil(3 * np.log2(sizes))
    for bucket in np.unique(size_buckets):
        members = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(sizes[members].max())
        batch_size = max(1, MAX_VALUES_PER_BATCH // (max(len(offsets), rank) * rank))
        for batch_start in range(0, len(members), batch_size):
            batch = members[batch_start : batch_start + batch_size]
            valid_mask = offsets < sizes[batch, None]
            idx = starts[batch, None] + offsets * valid_mask
            design = factors.take(factor_idx.take(idx.ravel()), axis=0)
            scales = (weights.take(idx) * valid_mask).ravel()
            # Most cells hold a single rating, so their rows need no scaling.
            design[np.flatnonzero(scales == 0)] = 0
            multi_rating_idx = np.flatnonzero(scales > 1)
            design[multi_rating_idx] *= scales[multi_rating_idx, None]
            target = (targets.take(idx) * valid_mask)[..., None]
            yield entity_ids[starts[batch]], design.reshape(
                *idx.shape, rank
            ), target, totals[batch]


def _solve_ridge(lhs: np.ndarray, rhs: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Add ``ridge`` to the diagonals of ``lhs`` in place and solve the linear systems."""
    diag_idx = np.arange(lhs.shape[1])
    lhs[:, diag_idx, diag_idx] += ridge[:, None]
    try:
        return np.linalg.solve(lhs, rhs)
    except np.linalg.LinAlgError:
        # With an extreme rating, the ridge term can be lost to rounding, leaving a singular matrix.
        return np.linalg.pinv(lhs, hermitian=True) @ rhs
