"""Alternating least squares (ALS) on explicit ratings, without bias terms.

The objective matches ``pyspark.ml``'s ALS. That estimator is not used here because it supports
only 32-bit ids, processes all ratings for a user or movie in one task, cannot warm start from saved
factors and exposes no per-iteration metrics.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from reelgrove.functions.draws import DEFAULT_SEED
from reelgrove.operators.partitioning import collect_within_limit
from reelgrove.operators.recommender import routed_matrix
from reelgrove.operators.recommender.blocked_matrix import (
    BlockedMatrix,
    max_broadcast_movies,
)
from reelgrove.operators.recommender.factors import FactorModel
from reelgrove.operators.recommender.fitting import aggregate_rating_cells
from reelgrove.operators.recommender.long_tail_matrix import LongTailMatrix
from reelgrove.operators.recommender.matrix import AlsSettings, RatingMatrix
from reelgrove.session import cached, shuffle_cleanup_enabled, small_arrow_batches
from reelgrove.sources.tables import create_local_df


@contextmanager
def rating_layouts(
    ratings: DataFrame, part: Column | None = None
) -> Iterator[Callable[[int], RatingMatrix]]:
    """Yield a function that returns a cached matrix of valid ratings for training at a given rank.

    Ranks whose per-task movie factors fit the broadcast limit share one layout, and each higher
    rank gets its own. All layouts produce the same results. ``part`` assigns 1-based group ids to
    ratings that may be held out from training. Models remain valid after the context exits.
    """
    spark = ratings.sparkSession
    cells = aggregate_rating_cells(
        ratings, (lit(0) if part is None else part).cast("int").alias("part")
    )
    movie_counts = collect_within_limit(
        ratings.groupBy("movie_id").count(), max_broadcast_movies(spark, 1)
    )
    matrix_cache, lock = {}, threading.Lock()

    def get_or_create_matrix(
        matrix_cls: type[RatingMatrix], head_size: int | None = None
    ) -> RatingMatrix:
        if (matrix_cls, head_size) not in matrix_cache:
            matrix = matrix_cls(cells, head_size or movie_counts)
            exit_stack.enter_context(cached(matrix.blocks)).count()
            matrix_cache[matrix_cls, head_size] = matrix
        return matrix_cache[matrix_cls, head_size]

    def get_matrix_for_rank(rank: int) -> RatingMatrix:
        broadcast_limit = max_broadcast_movies(spark, rank)
        collect_limit = routed_matrix.MAX_COLLECTED_MOVIES
        with lock:
            if movie_counts is not None and len(movie_counts) <= min(
                broadcast_limit, collect_limit
            ):
                return get_or_create_matrix(BlockedMatrix)
            if movie_counts is not None and collect_limit < broadcast_limit:
                matrix = get_or_create_matrix(routed_matrix.RoutedMatrix)
                if matrix.movies_per_task <= broadcast_limit:
                    return matrix
            return get_or_create_matrix(LongTailMatrix, broadcast_limit)

    with shuffle_cleanup_enabled(spark), small_arrow_batches(
        spark
    ), ExitStack() as exit_stack:
        yield get_matrix_for_rank


@contextmanager
def rating_matrix(
    ratings: DataFrame, rank: int, part: Column | None = None
) -> Iterator[RatingMatrix]:
    """Yield the matrix that :func:`rating_layouts` selects for ``rank``."""
    with rating_layouts(ratings, part) as get_matrix_for_rank:
        yield get_matrix_for_rank(rank)


def train_als(
    ratings: DataFrame, settings: AlsSettings = AlsSettings(), seed: int = DEFAULT_SEED
) -> FactorModel:
    """Train an ALS model on valid ratings, without deduplicating rows or user-movie pairs."""
    with rating_matrix(ratings, settings.rank) as matrix:
        return (
            matrix.fit(settings, seed=seed).model().in_single_precision().materialized()
        )


def trace_convergence(
    ratings: DataFrame,
    initial_factors: DataFrame,
    settings: AlsSettings,
    min_improvement: float = 0.001,
) -> DataFrame:
    """Record ``iteration``, ``train_rmse`` and ``loss`` until convergence or the iteration limit.

    The loss is a by-product of the movie normal equations, so tracking it needs no extra pass.
    """
    history = []
    with rating_matrix(ratings, settings.rank) as matrix:
        steps = matrix.iterate(settings.rank, settings.reg, start=initial_factors)
        previous_loss = float("inf")
        for iteration, step in enumerate(islice(steps, settings.iterations), 1):
            if step.n_ratings:
                history.append((iteration, step.train_rmse, step.loss))
            if step.loss >= (1 - min_improvement) * previous_loss:
                break
            previous_loss = step.loss
    return create_local_df(
        ratings.sparkSession, history, "iteration int, train_rmse double, loss double"
    )
