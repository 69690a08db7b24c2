"""ALS half-step: solve the user or movie factors while holding the other side fixed.

Each vector minimises the sum of squared errors over its ratings plus ``reg`` times the rating count
times its squared L2 norm (Zhou et al., 2008). Its normal equations are sums over its ratings, so
they use a partial map-side aggregation followed by a final aggregation after the shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from reelgrove.functions.arrow import pack_rows, to_lists, to_matrix, unpack_rows
from reelgrove.functions.least_squares import (
    build_normal_equations,
    equations_width,
    solve_normal_equations,
)
from reelgrove.operators.partitioning import (
    SALT_COL,
    find_hot_keys,
    lookup_join,
    sample_rows,
    with_salt,
)
from reelgrove.operators.ratings import RATING_KEY_COLUMNS
from reelgrove.operators.recommender.factors import FactorModel
from reelgrove.sources.scratch import materialize

DEFAULT_REG = 0.1
CELL_SUM_COLUMNS = ("n", "total", "squares")
VALUES_PER_CHUNK = 1 << 19

# A partial for one id: aggregated equations if `summed`, else one cell and its fixed-side vector.
PARTIAL_SCHEMA = "id bigint, summed boolean, numbers binary"
SOLUTION_SCHEMA = "id bigint, n_ratings bigint, features array<double>, squared_error double, penalty double"
SOLUTION_METRICS = ("n_ratings", "squared_error", "penalty")

Batches = Iterator[pa.RecordBatch]
Equations = tuple[np.ndarray, np.ndarray]


def aggregate_rating_cells(ratings: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate ratings into one cell per user-movie pair: count, sum and sum of squares."""
    rating = col("rating")
    sums = (count("*").cast("double"), F.sum(rating), F.sum(rating * rating))
    return ratings.groupBy(*RATING_KEY_COLUMNS, *extra_keys).agg(
        *(s.alias(n) for s, n in zip(sums, CELL_SUM_COLUMNS))
    )


def compute_partials_by_join(
    cells: DataFrame,
    fixed_factors: DataFrame,
    key: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join cells to the fixed factors and sum partials per ``key`` (``user_id`` or ``movie_id``).

    Cells with no match in ``fixed_factors`` are ignored. Both sides can be arbitrarily large.
    ``keys_like`` is a cheaper DataFrame to sample for hot keys in place of ``cells``.
    """
    [join_key] = set(RATING_KEY_COLUMNS) - {key}
    keys_like = cells if keys_like is None else keys_like
    vectors = fixed_factors.select(join_key, "features")
    joined = lookup_join(cells, vectors, join_key, row_id=[key], keys_like=keys_like)
    hot_keys = find_hot_keys(cells.sparkSession, sample_rows(keys_like.select(key)))
    salted = with_salt(joined, hot_keys, [join_key]).repartition(key, SALT_COL)
    sorted_cells = salted.sortWithinPartitions(key, join_key).select(
        key, *CELL_SUM_COLUMNS, "features"
    )
    return sorted_cells.mapInArrow(_sum_sorted_cells, PARTIAL_SCHEMA)


def build_partials_batch(
    ids: np.ndarray, values: np.ndarray, summed: bool
) -> pa.RecordBatch:
    """Build a record batch of input rows for :func:`solve_partials`."""
    is_summed = np.full(len(ids), summed)
    return pa.record_batch(
        {"id": ids, "summed": is_summed, "numbers": pack_rows(values)}
    )


def solve_partials(
    partials: DataFrame, rank: int, regs: Sequence[float], n_tasks: int | None = None
) -> DataFrame:
    """Shuffle partials by id, sum them in a deterministic order and solve the normal equations.

    To solve multiple fits at once, interleave their ids: each id uses ``regs[id % len(regs)]``.
    """
    solve = partial(solve_sorted_shares, rank, np.array(regs))
    return sort_partials(partials, n_tasks).mapInArrow(solve, SOLUTION_SCHEMA)


def sort_partials(partials: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Repartition and sort partials by id, with a deterministic order within each id."""
    tagged = partials.withColumn("origin", monotonically_increasing_id())
    by_id = tagged.repartition(n_tasks, "id") if n_tasks else tagged.repartition("id")
    return by_id.sortWithinPartitions("id", "origin")


def sum_solution_metrics(solution: pa.Table) -> tuple[int, float, float]:
    """Return the sum of each ``SOLUTION_METRICS`` column."""
    n_ratings, squared_error, penalty = (
        solution[name].to_numpy() for name in SOLUTION_METRICS
    )
    return int(n_ratings.sum()), math.fsum(squared_error), math.fsum(penalty)


def sum_normal_equations(rank: int) -> Column:
    """Sum normal equations from ``features`` and ``rating`` as a native aggregate for streaming."""
    values = [f"double(features[{i}])" for i in range(rank)]
    gram = [
        f"{left} * {right}" for i, left in enumerate(values) for right in values[i:]
    ]
    terms = [*gram, *(f"{value} * rating" for value in values), "rating * rating", "1D"]
    return expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
        "equations"
    )


def solve_equation_sums(sums: DataFrame, key: str, reg: float) -> DataFrame:
    """Solve final :func:`sum_normal_equations` rows into ``key``, ``n_ratings``, ``features``."""

    def solve(batches: Batches) -> Batches:
        for batch in batches:
            yield _build_solution_batch(
                np.asarray(batch[key]), to_matrix(batch["equations"]), reg
            )

    solution = sums.mapInArrow(solve, SOLUTION_SCHEMA)
    return solution.select(col("id").alias(key), "n_ratings", "features")


def fold_in_users(
    model: FactorModel, ratings: DataFrame, reg: float = DEFAULT_REG
) -> DataFrame:
    """Compute factors for new users from their ratings of movies already in the model."""
    known_users = model.users.select("user_id")
    cells = aggregate_rating_cells(
        lookup_join(ratings, known_users, "user_id", "left_anti")
    )
    partials = compute_partials_by_join(
        materialize(cells, "cells"), model.movies, "user_id"
    )
    solution = solve_partials(partials, model.rank, [reg])
    return solution.selectExpr("id AS user_id", "n_ratings", "features")


def solve_sorted_shares(rank: int, regs: np.ndarray, batches: Batches) -> Batches:
    """Sum and solve the normal equations for one partition of :func:`sort_partials` output."""
    width = equations_width(rank)
    rows_per_chunk = max(1, VALUES_PER_CHUNK // width)

    def to_equations(partials: pa.RecordBatch) -> Equations:
        ids = np.asarray(partials["id"])
        is_summed = np.asarray(partials["summed"])
        if is_summed.all():
            return ids, unpack_rows(partials["numbers"])
        cells = unpack_rows(partials["numbers"].filter(~is_summed))
        chunks = list(
            _iter_equations(ids[~is_summed], *np.hsplit(cells, [len(CELL_SUM_COLUMNS)]))
        )
        if is_summed.any():
            chunks.append(
                (ids[is_summed], unpack_rows(partials["numbers"].filter(is_summed)))
            )
        ids, equations = map(np.concatenate, zip(*chunks))
        order = np.argsort(ids, kind="stable")
        return ids[order], equations[order]

    def iter_chunks() -> Iterator[Equations]:
        for batch in batches:
            for offset in range(0, len(batch), rows_per_chunk):
                yield to_equations(batch.slice(offset, rows_per_chunk))

    for ids, equations in _sum_by_id(iter_chunks()):
        yield _build_solution_batch(ids, equations, regs[ids % len(regs)])


def _sum_sorted_cells(batches: Batches) -> Batches:
    """Aggregate (id, cell sums, fixed-side vector) rows, sorted by id, into one partial per id."""

    def iter_chunks() -> Iterator[Equations]:
        for batch in batches:
            ids, *sums, features = batch.columns
            yield from _iter_equations(ids, np.column_stack(sums), to_matrix(features))

    for ids, equations in _sum_by_id(iter_chunks()):
        yield build_partials_batch(ids, equations, summed=True)


def _iter_equations(
    ids: pa.Array, cells: np.ndarray, vectors: np.ndarray
) -> Iterator[Equations]:
    """Yield normal equations in bounded chunks from sorted cells and their fixed-side vectors."""
    width = equations_width(vectors.shape[1])
    ids = np.asarray(ids)
    vectors = np.ascontiguousarray(vectors)
    n_chunks = min(len(ids), math.ceil(len(ids) * width / VALUES_PER_CHUNK))
    for rows in np.array_split(np.arange(len(ids)), n_chunks):
        unique_ids, inverse = np.unique(ids[rows], return_inverse=True)
        equations = np.empty((len(unique_ids), width))
        for indices, batch_equations in build_normal_equations(
            inverse, rows, cells[rows], vectors
        ):
            equations[indices] = batch_equations
        yield unique_ids, equations


def _sum_by_id(chunks: Iterable[Equations]) -> Iterator[Equations]:
    """Sum rows per id across chunks sorted by id, buffering one chunk at a time."""
    pending_ids = pending_sums = None
    for ids, rows in chunks:
        ids, starts = np.unique(ids, return_index=True)
        sums = np.add.reduceat(rows, starts) if len(ids) < len(rows) else rows.copy()
        if pending_ids is not None:
            if pending_ids[-1] == ids[0]:
                sums[0] += pending_sums[-1]
                pending_ids = pending_ids[:-1]
                pending_sums = pending_sums[:-1]
            if len(pending_ids):
                yield pending_ids, pending_sums
        pending_ids, pending_sums = ids, sums
    if pending_ids is not None:
        yield pending_ids, pending_sums


def _build_solution_batch(
    ids: np.ndarray, equations: np.ndarray, reg: float | np.ndarray
) -> pa.RecordBatch:
    vectors, squared_error, penalty = solve_normal_equations(equations, reg)
    return pa.record_batch(
        {
            "id": ids,
            "n_ratings": equations[:, -1].astype(np.int64),
            "features": to_lists(vectors),
            "squared_error": squared_error,
            "penalty": penalty,
        }
    )
