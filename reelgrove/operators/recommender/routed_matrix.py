"""Rating matrix layout for catalogues whose movie factors are too costly to collect each iteration.

Only the vectors of a bounded number of *popular* movies are collected and broadcast. The rest are
written by the tasks that solve them and shuffled only to the partitions that reference them. A
partition is keyed by its ``lead`` user, and its first block holds all its vectors in ``parcel``.
"""

from collections.abc import Iterator, Sequence
from functools import cache, cached_property, partial, reduce
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit

from reelgrove.functions.arrow import to_matrix
from reelgrove.operators.recommender.blocked_matrix import BlockedMatrix, unpack_blocks
from reelgrove.operators.recommender.factors import FactorModel
from reelgrove.operators.recommender.fitting import (
    SOLUTION_METRICS,
    SOLUTION_SCHEMA,
    Batches,
    sum_solution_metrics,
    solve_sorted_shares,
    sort_partials,
)
from reelgrove.operators.recommender.matrix import (
    FitSpec,
    HeldOutErrors,
    IterationState,
)
from reelgrove.sources.scratch import create_scratch_folder, write_and_reload

MAX_COLLECTED_MOVIES = 4096

_DESTINATIONS_FIELD = "leads array<bigint>"


class _MovieFactors(NamedTuple):
    """Movie factors for a group of fits. A ``stored`` id is ``movie_index * n_fits + fit_index``."""

    popular: np.ndarray
    stored: DataFrame


class RoutedMatrix(BlockedMatrix):
    """Rating matrix with routed movie factors, written out each iteration to truncate lineage."""

    def __init__(self, cells: DataFrame, catalogue: pa.Table):
        super().__init__(cells, catalogue)
        n_frequent = int(np.count_nonzero(self._counts >= self.partitions))
        self._n_popular = min(n_frequent, MAX_COLLECTED_MOVIES)
        movie_indices = pa.table(
            {"movie_id": self._ids, "place": np.arange(len(self._ids))}
        )
        self._places = self._spark.createDataFrame(movie_indices)
        # Repartition, or Spark would compute a local relation's initial vectors on the driver.
        self.movie_ids = self.movie_ids.repartition(self.partitions, "movie_id")
        by_lead = self.blocks.repartition(self.partitions, "lead")
        self.blocks = by_lead.sortWithinPartitions("lead", "first_user")

    @cached_property
    def movies_per_task(self) -> int:
        """The number of popular movies plus the most movies routed to any one partition."""
        _, bitmaps = self._routes.value
        return self._n_popular + int(np.bitwise_count(bitmaps).sum(axis=1).max())

    @cached_property
    def _routes(self) -> Broadcast:
        """The routing table: each partition's ``lead`` and a bitmap of the movies routed to it."""
        find_required = partial(
            _find_required_movies_by_partition, len(self._ids), self._n_popular
        )
        rows = self.blocks.mapInArrow(
            find_required, "lead bigint, bits binary"
        ).collect()
        bitmaps = np.stack([np.frombuffer(row.bits, np.uint8) for row in rows])
        return self._spark.sparkContext.broadcast(
            (np.array([row.lead for row in rows]), bitmaps)
        )

    def _advance(
        self, movies: DataFrame, rank: int, fits: Sequence[FitSpec]
    ) -> Iterator[list[IterationState]]:
        folder = create_scratch_folder(self._spark, "movie-vectors")
        n_fits = len(fits)

        def checkpoint_factors(
            df: DataFrame, iteration: int
        ) -> tuple[_MovieFactors, list[pa.Table]]:
            stored = write_and_reload(df, f"{folder}/{iteration}")
            collected = (
                stored.filter(col("id") < self._n_popular * n_fits)
                .drop("leads")
                .toArrow()
            )
            movie_indices, fit_indices = np.divmod(collected["id"], n_fits)
            popular = np.full((n_fits, self._n_popular, rank), np.nan)
            is_movie = movie_indices >= 0
            if is_movie.any():
                features = collected["features"].filter(is_movie)
                popular[fit_indices[is_movie], movie_indices[is_movie]] = to_matrix(
                    features
                )
            return _MovieFactors(popular, stored), [
                collected.filter(fit_indices == i) for i in range(n_fits)
            ]

        before, _ = checkpoint_factors(self._starting_rows(movies, n_fits), 0)
        for iteration in count(1):
            popular_bc = self._broadcast_for_pass(before.popular)
            after, metrics = checkpoint_factors(
                self._solved_rows(before, popular_bc, fits), iteration
            )
            popular_bc.destroy()
            errors_fn = cache(partial(self._routed_errors, before, after, fits))
            yield [
                IterationState(
                    *sum_solution_metrics(metrics[i]),
                    model=partial(self._routed_model, before, after, i, fit),
                    held_out_errors=lambda i=i, errors_fn=errors_fn: errors_fn()[i],
                )
                for i, fit in enumerate(fits)
            ]
            before = after

    def _starting_rows(self, movies: DataFrame, n_fits: int) -> DataFrame:
        id_expr = (
            f"explode(sequence(place * {n_fits}, (place + 1) * {n_fits} - 1)) AS id"
        )
        factors = movies.join(self._places.hint("merge"), "movie_id").selectExpr(
            id_expr, "features"
        )
        add_destinations = partial(
            map, partial(_with_destinations, self._routes, n_fits)
        )
        return factors.mapInArrow(
            add_destinations,
            f"id bigint, features array<double>, {_DESTINATIONS_FIELD}",
        )

    def _solved_rows(
        self, before: _MovieFactors, popular_bc: Broadcast, fits: Sequence[FitSpec]
    ) -> DataFrame:
        n_fits, _, rank = before.popular.shape
        partials = self._shares(
            self._with_parcels(_stack_factor_layers(before)), popular_bc, rank, fits
        )
        regs = np.array([fit.reg for fit in fits])
        solve = partial(_solve_and_route, self._routes, self._n_popular, rank, regs)
        sorted_partials = sort_partials(partials, self._solvers(rank, n_fits))
        return sorted_partials.mapInArrow(
            solve, f"{SOLUTION_SCHEMA}, {_DESTINATIONS_FIELD}"
        )

    def _routed_errors(
        self, before: _MovieFactors, after: _MovieFactors, fits: Sequence[FitSpec]
    ) -> list[HeldOutErrors]:
        blocks = self._with_parcels(_stack_factor_layers(before, after))
        return self.errors(blocks, before.popular, after.popular, fits)

    def _routed_model(
        self, before: _MovieFactors, after: _MovieFactors, fit_index: int, fit: FitSpec
    ) -> FactorModel:
        is_fit_layer = col("layer") == fit_index
        blocks = self._with_parcels(
            _stack_factor_layers(before)
            .filter(is_fit_layer)
            .withColumn("layer", lit(0))
        )
        movies = (
            _stack_factor_layers(after)
            .filter(is_fit_layer)
            .join(self._places.hint("merge"), "place")
        )
        return FactorModel(
            self.users(blocks, before.popular[fit_index], fit),
            movies.select("movie_id", "n_ratings", "features"),
            before.popular.shape[2],
        )

    def _with_parcels(self, layers: DataFrame) -> DataFrame:
        """Join routed vectors to the cached blocks, co-partitioned to avoid shuffling the blocks."""
        routed = layers.selectExpr(
            "explode(leads) AS sent_to", "struct(layer, place, features) AS v"
        )
        by_lead = routed.repartition(self.partitions, "sent_to").groupBy("sent_to")
        partition_vectors = by_lead.agg(collect_list("v").alias("parcel")).hint("merge")
        join_condition = expr("lead = sent_to AND first_user <= lead")
        joined = self.blocks.join(partition_vectors, join_condition, "left")
        return joined.selectExpr("lead", "block", "coalesce(parcel, array()) AS parcel")


def _stack_factor_layers(*states: _MovieFactors) -> DataFrame:
    """Union the stored vectors, adding the movie index ``place`` and a ``layer`` per state and fit."""

    def with_indices(state_index: int, state: _MovieFactors) -> DataFrame:
        n_fits = len(state.popular)
        layer_expr = f"{state_index * n_fits} + id % {n_fits} AS layer"
        index_expr = f"id div {n_fits} AS place"
        return state.stored.filter("id >= 0").selectExpr("*", layer_expr, index_expr)

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, map(with_indices, count(), states))


def _find_required_movies_by_partition(
    n_movies: int, n_popular: int, batches: Batches
) -> Batches:
    for lead, blocks in groupby(unpack_blocks(batches), attrgetter("lead")):
        is_required = np.zeros(n_movies, dtype=bool)
        for block in blocks:
            is_required[block.movies] = True
        is_required[:n_popular] = False
        bitmap = np.packbits(is_required, bitorder="little").tobytes()
        yield pa.record_batch({"lead": [lead], "bits": [bitmap]})


def _with_destinations(
    routes: Broadcast, n_fits: int, vectors: pa.RecordBatch
) -> pa.RecordBatch:
    """Add ``leads``, the keys of the partitions that need each vector."""
    leads, bitmaps = routes.value
    byte_index, bit_index = np.divmod(np.asarray(vectors["id"]) // n_fits, 8)
    rows, partitions = np.nonzero(
        (bitmaps[:, byte_index] >> bit_index.astype(np.uint8) & 1).T
    )
    offsets = np.searchsorted(rows, np.arange(len(vectors) + 1)).astype(np.int32)
    return vectors.append_column(
        "leads", pa.ListArray.from_arrays(offsets, leads[partitions])
    )


def _solve_and_route(
    routes: Broadcast, n_popular: int, rank: int, regs: np.ndarray, batches: Batches
) -> Batches:
    """Yield the solved factors, then non-popular movies' metric totals per fit at movie index -1."""
    n_fits = len(regs)
    totals = np.zeros((len(SOLUTION_METRICS), n_fits))
    routed = None
    for solved in solve_sorted_shares(rank, regs, batches):
        yield (routed := _with_destinations(routes, n_fits, solved))
        non_popular = solved.filter(np.asarray(solved["id"]) >= n_popular * n_fits)
        fit_indices = np.asarray(non_popular["id"]) % n_fits
        totals += [
            np.bincount(fit_indices, non_popular[name], n_fits)
            for name in SOLUTION_METRICS
        ]
    if routed is not None:
        summary_columns = {
            "id": np.arange(-n_fits, 0),
            **dict(zip(SOLUTION_METRICS, totals)),
        }
        null_columns = dict.fromkeys(["features", "leads"], [None] * n_fits)
        yield pa.record_batch(summary_columns | null_columns, schema=routed.schema)
