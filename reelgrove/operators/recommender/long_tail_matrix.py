"""Rating matrix layout for catalogues whose movie factors are too large to broadcast.

The *head* is the most rated movies, up to the number that fits in one task. Cells are grouped once
into user blocks. Each partition receives one ``parcel`` array with the head vectors it references,
and each block receives only the tail vectors it references. An iteration therefore shuffles only
vectors and collects none to the driver, and its overhead scales with the size of the long tail.

A *heavy* user, such as a shared account, has more tail ratings than the per-block limit. Only
these users' cells are joined to their vectors with salted joins, spreading them over many tasks.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from reelgrove.operators.partitioning import lookup_join, sample_rows
from reelgrove.operators.ratings import RATING_KEY_COLUMNS
from reelgrove.operators.recommender.blocked_matrix import (
    CELLS_PER_BLOCK,
    BlockedMatrix,
)
from reelgrove.operators.recommender.factors import FactorModel, predict
from reelgrove.operators.recommender.fitting import (
    CELL_SUM_COLUMNS,
    compute_partials_by_join,
    solve_partials,
)
from reelgrove.operators.recommender.matrix import (
    FitSpec,
    HeldOutErrors,
    IterationState,
    RatingMatrix,
)
from reelgrove.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_reload,
)

# Block size threshold as a fraction of the head size. A block's last user can add at most the same
# number of tail cells again, so a block's vectors stay within about half the broadcast limit.
HEAD_BLOCK_FRACTION = 0.25


class LongTailMatrix(RatingMatrix):
    """Head/tail rating matrix. Each iteration writes out its movie factors to truncate lineage."""

    def __init__(self, cells: DataFrame, max_head_size: int):
        spark, cells = cells.sparkSession, materialize(cells, "cells")
        movie_counts = materialize(cells.groupBy("movie_id").count(), "movies")
        head = (
            movie_counts.orderBy(desc("count"), "movie_id")
            .limit(max_head_size)
            .toArrow()
        )
        block_size = min(
            CELLS_PER_BLOCK, math.ceil(HEAD_BLOCK_FRACTION * max_head_size)
        )

        def filter_cells(lookup: DataFrame, join_key: str, how: str) -> DataFrame:
            return lookup_join(
                cells, lookup.select(join_key), join_key, how, row_id=RATING_KEY_COLUMNS
            )

        tail_cells = filter_cells(spark.createDataFrame(head), "movie_id", "left_anti")
        user_tail_counts = tail_cells.groupBy("user_id").count()
        heavy_users = materialize(
            user_tail_counts.filter(col("count") > block_size), "heavy-users"
        )
        regular_cells, self._heavy = cells, None
        if not heavy_users.isEmpty():
            regular_cells = filter_cells(heavy_users, "user_id", "left_anti")
            self._heavy = _JoinedCells(
                filter_cells(heavy_users, "user_id", "left_semi")
            )

        n_tail_cells = cells.count() - int(np.sum(head["count"]))
        self._head = BlockedMatrix(regular_cells, head, n_tail_cells, block_size)
        # Materialize so that the block boundaries the routes depend on survive executor loss.
        blocks = materialize(self._head.blocks, "blocks")
        self._routes = blocks.select(
            "first_user", explode("tail_ids").alias("movie_id")
        )
        blocks_with_lead = blocks.select("first_user", "block").join(
            self._leads(blocks), "first_user"
        )
        self.blocks = self._by_block(blocks_with_lead).sortWithinPartitions(
            "first_user"
        )
        required_movies = self._head.needs(self.blocks).groupBy("movie_id", "place")
        self._head_routes = materialize(
            required_movies.agg(collect_list("lead").alias("leads")), "routes"
        )
        self.movie_ids = movie_counts.select("movie_id")

    def _iterate(
        self, movies: DataFrame, rank: int, fits: Sequence[FitSpec]
    ) -> Iterator[Sequence[IterationState]]:
        return zip(*(self._advance(movies, rank, fit) for fit in fits))

    def _advance(
        self, movies: DataFrame, rank: int, fit: FitSpec
    ) -> Iterator[IterationState]:
        folder = create_scratch_folder(movies.sparkSession, "movie-vectors")
        before = write_and_reload(movies, f"{folder}/0")
        for iteration in count(1):
            with scratch_scope():
                solved = solve_partials(
                    self._shares(before, rank, fit), rank, [fit.reg]
                )
                after = write_and_reload(
                    solved.withColumnRenamed("id", "movie_id"), f"{folder}/{iteration}"
                )
            metrics = after.agg(
                *map(F.sum, ("n_ratings", "squared_error", "penalty"))
            ).fillna(0)
            args = before, after, rank, fit
            model_fn = partial(self._model, *args)
            errors_fn = partial(self._errors, *args)
            yield IterationState(*metrics.first(), model_fn, errors_fn)
            before = after

    def _shares(self, before: DataFrame, rank: int, fit: FitSpec) -> DataFrame:
        partials = self._head.shares(
            self._with_vectors(rank, before), np.empty((0, rank)), fit
        )
        return (
            partials.union(self._heavy.shares(before, rank, fit))
            if self._heavy
            else partials
        )

    def _model(
        self, before: DataFrame, after: DataFrame, rank: int, fit: FitSpec
    ) -> FactorModel:
        users = self._head.users(
            self._with_vectors(rank, before), np.empty((0, rank)), fit
        )
        if self._heavy:
            users = users.union(self._heavy.users(before, rank, fit))
        return FactorModel(
            users, after.select("movie_id", "n_ratings", "features"), rank
        )

    def _errors(
        self, before: DataFrame, after: DataFrame, rank: int, fit: FitSpec
    ) -> HeldOutErrors:
        blocks = self._with_vectors(rank, before, after)
        empty_factors = np.empty((1, 0, rank))
        partial_errors = self._head.errors(blocks, empty_factors, empty_factors, [fit])
        if self._heavy:
            partial_errors.append(self._heavy.errors(before, after, rank, fit))
        return HeldOutErrors(*map(sum, zip(*partial_errors)))

    def _leads(self, blocks: DataFrame) -> DataFrame:
        """Map each block to ``lead``, the lowest ``first_user`` in its target partition."""
        assignments = self._by_block(blocks.select("first_user"))
        assignments = assignments.withColumn("partition", spark_partition_id())
        lead = F.min("first_user").over(Window.partitionBy("partition"))
        return broadcast(
            materialize(assignments.select("first_user", lead.alias("lead")), "leads")
        )

    def _with_vectors(self, rank: int, *factor_dfs: DataFrame) -> DataFrame:
        """Extend :meth:`_with_tail` with the head vectors, on each partition's first block."""
        routes = self._head_routes.hint("merge")
        # Select the same columns as the tail join so both joins reuse one shuffle per table.
        head_dfs = (
            df.select("movie_id", "features").join(routes, "movie_id")
            for df in factor_dfs
        )
        layers = (
            df.withColumn("layer", lit(layer)) for layer, df in enumerate(head_dfs)
        )
        routed = reduce(DataFrame.union, layers).withColumn(
            "first_user", explode("leads")
        )
        vector_list = collect_list(struct("layer", "place", "features")).alias("parcel")
        head_vectors = (
            self._by_block(routed).groupBy("first_user").agg(vector_list).hint("merge")
        )
        joined = self._with_tail(rank, *factor_dfs).join(
            head_vectors, "first_user", "left"
        )
        return joined.withColumn("parcel", coalesce("parcel", array()))

    def _with_tail(self, rank: int, *factor_dfs: DataFrame) -> DataFrame:
        """Return the blocks with ``tail_vectors`` from each factor table, NaN where missing."""
        nan_vector = array_repeat(lit(math.nan), rank)
        appended_values = concat("values", coalesce("features", nan_vector))
        routed = self._routes.withColumn("values", array().cast("array<double>"))
        for df in factor_dfs:
            # Force a sort-merge join, or Spark would collect a small factor table to broadcast it.
            factors = df.select("movie_id", "features").hint("merge")
            joined = routed.join(factors, "movie_id", "left")
            routed = joined.withColumn("values", appended_values).drop("features")
        sorted_vectors = sort_array(collect_list(struct("movie_id", "values")))
        by_block = self._by_block(routed).groupBy("first_user")
        tail_vectors = by_block.agg(
            flatten(sorted_vectors["values"]).alias("tail_vectors")
        )
        return self.blocks.join(tail_vectors.hint("merge"), "first_user", "left")

    def _by_block(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the cached blocks so that joins do not shuffle the blocks."""
        return df.repartition(self._head.partitions, "first_user")


class _JoinedCells:
    """All cells of the heavy users, with one key sample reused by every join to find hot keys."""

    def __init__(self, cells: DataFrame):
        self._cells = materialize(cells, "heavy-cells")
        self._sample = cells.sparkSession.createDataFrame(
            sample_rows(self._cells.select(*RATING_KEY_COLUMNS))
        )

    def users(self, before: DataFrame, rank: int, fit: FitSpec) -> DataFrame:
        """Solve for the heavy users' factors with the movie factors held fixed."""
        solved = solve_partials(
            self._equations(before, "user_id", fit), rank, [fit.reg]
        )
        return solved.selectExpr("id AS user_id", "n_ratings", "features")

    def shares(self, before: DataFrame, rank: int, fit: FitSpec) -> DataFrame:
        """Compute the heavy users' partial sums of the movies' normal equations."""
        return self._equations(
            materialize(self.users(before, rank, fit), "users"), "movie_id", fit
        )

    def errors(
        self, before: DataFrame, after: DataFrame, rank: int, fit: FitSpec
    ) -> HeldOutErrors:
        """Compute the error sums over the heavy users' held-out cells."""
        prediction, (n, total, squares) = col("prediction"), map(col, CELL_SUM_COLUMNS)
        terms = (n, total, squares, squares - prediction * (2 * total - prediction * n))
        scored_sums = (F.sum(when(prediction.isNotNull(), term)) for term in terms)
        test_df = self._cells.filter(col("part") == fit.held_out)
        with scratch_scope():
            model = FactorModel(
                self.users(before, rank, fit), after, rank
            ).materialized()
            predictions = predict(
                model, test_df, keep_unscored=True, row_id=RATING_KEY_COLUMNS
            )
            return HeldOutErrors(
                *predictions.agg(F.sum(n), *scored_sums).fillna(0).first()
            )

    def _equations(self, fixed_factors: DataFrame, key: str, fit: FitSpec) -> DataFrame:
        train_df = self._cells.filter(col("part") != fit.held_out)
        return compute_partials_by_join(
            train_df, fixed_factors, key, keys_like=self._sample
        )
