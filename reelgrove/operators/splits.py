"""Operators for splitting data into training and evaluation sets.

Each split operator adds a column that identifies a row's set, and keeps all rows.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from reelgrove.functions.draws import DEFAULT_SEED, portable_uniform, uniform
from reelgrove.operators.ordering import (
    InputOrder,
    with_row_number_for_write,
    with_row_number_by_key,
)
from reelgrove.operators.partitioning import sample_rows
from reelgrove.sources.scratch import materialize

SPLIT_WEIGHTS = {"train": 0.8, "validation": 0.1, "test": 0.1}
FOLDS = 5
# Standard holdouts: the 1-based, inclusive range of each user's ratings used as the test set.
HOLDOUTS = {"ua": (1, 10), "ub": (11, 20)}
EVALUATION_SETS = (*(f"u{fold}" for fold in range(1, FOLDS + 1)), *HOLDOUTS)
EXPORT_SORT_COLUMNS = ("user_id", "movie_id", "line_id")


def random_split(
    df: DataFrame,
    keys: Sequence[str] = ("line_id",),
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    draw: Callable[..., Column] = uniform,
) -> DataFrame:
    """Add a weighted random ``split`` column that depends only on the seed and the key columns."""
    if min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError("Weights must not be negative, and one must be positive.")
    random_value = draw(seed, *keys)
    total_weight = sum(weights.values())
    *upper_bounds, (last_name, _) = zip(weights, accumulate(weights.values()))
    split = lit(last_name)
    for name, bound in reversed(upper_bounds):
        split = when(random_value < bound / total_weight, name).otherwise(split)
    return df.withColumn("split", split)


def stable_split(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``split`` per user-movie pair that is stable across systems and as the data grows."""
    return random_split(
        ratings, ("user_id", "movie_id"), seed=seed, draw=portable_uniform
    )


def union_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in any of the named splits, keeping duplicates."""
    return df.filter(col("split").isin(*split_names))


def count_split_rows(df: DataFrame) -> dict[str, int]:
    """Return the row count of each standard split, keyed as ``n_<split>``."""
    count_exprs = (
        count_if(col("split") == name).alias(f"n_{name}") for name in SPLIT_WEIGHTS
    )
    return df.agg(*count_exprs).first().asDict()


def kfold_split(
    df: DataFrame, folds: int = FOLDS, order_by: str = "line_id"
) -> DataFrame:
    """Add the input ``position`` and ``test_fold``, using contiguous folds of nearly equal size."""
    order = InputOrder(df, order_by)
    fold = expr(f"int(1 + (position - 1) * {folds} div {max(order.size, 1)})")
    return order.numbered().withColumn("test_fold", fold)


def fold_column(
    df: DataFrame,
    folds: int = FOLDS,
    order_by: str = "line_id",
    sample: pa.Table | None = None,
) -> Column:
    """Return the :func:`kfold_split` fold as an expression, for callers that need no positions.

    Only the first key of each fold is looked up, so the table is not shuffled.
    """
    order = InputOrder(df.select(order_by), order_by, sample)
    fold_starts = [
        (fold * order.size + folds - 1) // folds + 1 for fold in range(1, folds)
    ]
    boundary_keys = order.keys_at(
        [start for start in fold_starts if start <= order.size]
    )
    return sum(((col(order_by) >= key).cast("int") for key in boundary_keys), lit(1))


def with_user_position(
    df: DataFrame, user_col: str = "user_id", sample: pa.Table | None = None
) -> DataFrame:
    """Add ``user_position``, the row number per user in input order."""
    return with_row_number_by_key(df, user_col, "user_position", sample=sample)


def side(is_test: Column) -> Column:
    """Return ``test`` where the condition is true, and ``base`` where it is false or null."""
    return when(is_test, "test").otherwise("base")


def holdout_side(start: int, stop: int) -> Column:
    """Return ``test`` for user positions ``start`` to ``stop`` inclusive, and ``base`` otherwise."""
    return side(col("user_position").between(start, stop))


def user_holdout(
    df: DataFrame, start: int, stop: int, max_test: int = 0, user_col: str = "user_id"
) -> DataFrame:
    """Add ``side``: ``test`` for each user's rows ``start`` to ``stop``, and ``base`` otherwise.

    A positive ``max_test`` caps the total number of test rows across all users, holding out only
    the earliest in input order.
    """
    numbered_df = with_user_position(df, user_col)
    split_df = numbered_df.withColumn("side", holdout_side(start, stop)).drop(
        "user_position"
    )
    if max_test <= 0:
        return split_df
    split_df = materialize(split_df, "holdout")
    is_candidate = col("side") == "test"
    candidates = InputOrder(split_df.filter(is_candidate).select("line_id"))
    if candidates.size <= max_test:
        return split_df
    [last_line_id] = candidates.keys_at([max_test])
    return split_df.withColumn(
        "side", side(is_candidate & (col("line_id") <= last_line_id))
    )


def with_evaluation_sets(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a boolean column for each of the ``EVALUATION_SETS`` that flags its test rows.

    The result is range-partitioned by ``EXPORT_SORT_COLUMNS``.
    """
    sample = sample_rows(df.select("user_id", "line_id"), n_rows)
    fold = fold_column(df, sample=sample)
    test_flags = [fold == fold_id for fold_id in range(1, FOLDS + 1)]
    test_flags += [holdout_side(*bounds) == "test" for bounds in HOLDOUTS.values()]
    max_position = max(stop for _, stop in HOLDOUTS.values())
    numbered_df = with_row_number_for_write(
        df, EXPORT_SORT_COLUMNS, "user_position", max_position, n_rows, sample
    )
    return numbered_df.withColumns(dict(zip(EVALUATION_SETS, test_flags))).drop(
        "user_position"
    )
