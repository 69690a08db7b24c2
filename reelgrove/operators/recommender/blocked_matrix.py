"""Blocked rating matrix layout for any number of users and a catalogue small enough to broadcast.

Cells are cached in blocks that never split a user, and are not shuffled again. A user has at most
one cell per movie and part, so even the most active user fits in a block. In each pass, a task
solves its user factors and computes partial normal equations for the movies. Only these partials
are shuffled, so shuffle size does not grow with movie popularity, and the user factor table is not
built until a model is requested. Each pass updates as many fits as the broadcast and aggregation
limits allow. Work is split by fit first and by ratings second, because each additional slice of
the ratings shuffles another set of partial sums per fit.
"""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from reelgrove.functions.arrow import pack_rows, to_lists, to_matrix, unpack_rows
from reelgrove.functions.least_squares import (
    build_normal_equations,
    equations_width,
    solve_factors,
)
from reelgrove.operators.partitioning import max_broadcast_rows
from reelgrove.operators.recommender.factors import FactorModel
from reelgrove.operators.recommender.fitting import (
    CELL_SUM_COLUMNS,
    PARTIAL_SCHEMA,
    Batches,
    build_partials_batch,
    sum_solution_metrics,
    solve_partials,
)
from reelgrove.operators.recommender.matrix import (
    FitSpec,
    HeldOutErrors,
    IterationState,
    RatingMatrix,
)

CELLS_PER_BLOCK = 1 << 18
MAX_RATINGS_PER_TASK = 16_000_000
MIN_TASKS = 2
# Work is ratings times the total rank of all fits. Below this, task overhead outweighs the speedup.
MIN_WORK_PER_TASK = 1_500_000
# The partition count of the cached blocks is sized for a pass with this much work per rating.
HEAVY_WORK_PER_RATING = 125
# Split the ratings into more slices only while core utilisation is below this fraction.
MIN_BUSY_SHARE = 0.8
MAX_SUMMED_BYTES = 256 << 20
SHARE_BYTES_PER_BATCH = 8 << 20

_BLOCK_SCHEMA = "lead bigint, first_user bigint, tail_ids array<bigint>, block binary"
_REQUIRED_MOVIES_SCHEMA = "lead bigint, movie_id bigint, place bigint"
_USER_SCHEMA = "user_id bigint, n_ratings bigint, features array<double>"
_ERROR_FIELDS = HeldOutErrors._fields
_ERRORS_SCHEMA = "fit bigint, " + ", ".join(f"{name} double" for name in _ERROR_FIELDS)


def max_broadcast_movies(spark: SparkSession, rank: int) -> int:
    """Return the maximum number of movie vectors that can be broadcast."""
    return max_broadcast_rows(spark, 8 * (rank + 1))


def max_preaggregated_movies(rank: int) -> int:
    """Return the maximum number of movies whose normal equations a task can pre-aggregate."""
    return MAX_SUMMED_BYTES // (8 * equations_width(rank))


class BlockedMatrix(RatingMatrix):
    """Rating cells stored in ``blocks``, cached by the caller and recomputed on executor loss.

    ``catalogue`` holds the rating ``count`` per ``movie_id``. Movies are indexed by descending
    count. ``before`` and ``after`` are the movie factors before and after an iteration, with one
    matrix per fit for methods that take multiple fits.

    ``n_tail_cells`` is the number of cells for long-tail movies outside the catalogue. A block
    lists these movies in ``tail_ids`` and needs their ``tail_vectors`` attached for each pass,
    ordered by movie, with each movie's ``before`` vector followed by its ``after`` vector.
    """

    def __init__(
        self,
        cells: DataFrame,
        catalogue: pa.Table,
        n_tail_cells: int = 0,
        cells_per_block: int | None = None,
    ):
        self._spark = cells.sparkSession
        catalogue = catalogue.sort_by(
            [("count", "descending"), ("movie_id", "ascending")]
        )
        self._ids = np.asarray(catalogue["movie_id"])
        self._counts = np.asarray(catalogue["count"])
        self.movie_ids = self._spark.createDataFrame(catalogue.select(["movie_id"]))
        self._n_ratings = int(self._counts.sum()) + n_tail_cells
        self.partitions = self._tasks(HEAVY_WORK_PER_RATING)

        by_user = cells.repartition(self.partitions, "user_id")
        # Spark sorts much faster on a single numeric key, and each block sorts its own cells.
        sorted_cells = by_user.sortWithinPartitions("user_id")
        pack = partial(_pack_blocks, self._ids, cells_per_block or CELLS_PER_BLOCK)
        self.blocks = sorted_cells.mapInArrow(pack, _BLOCK_SCHEMA)

    @property
    def movies_per_task(self) -> int:
        """The maximum number of movie vectors a task holds in memory at once."""
        return len(self._ids)

    def by_place(self, movies: pa.Table, rank: int) -> np.ndarray:
        """Return movie vectors in catalogue order, with NaN for any missing from ``movies``."""
        vectors = np.full((len(self._ids), rank), np.nan)
        if len(movies):
            vectors[_find_indices(self._ids, movies["movie_id"])] = to_matrix(
                movies["features"]
            )
        return vectors

    def needs(self, blocks: DataFrame) -> DataFrame:
        """Return the catalogue movie ids and indices each partition needs, keyed by ``lead``."""
        return blocks.mapInArrow(
            partial(_find_required_movies, self._ids), _REQUIRED_MOVIES_SCHEMA
        )

    def users(self, blocks: DataFrame, before: np.ndarray, fit: FitSpec) -> DataFrame:
        """Solve the user factors with the movie factors held fixed."""
        shared = self._spark.sparkContext.broadcast(before[None])
        return blocks.mapInArrow(
            partial(_compute_user_factors, shared, fit), _USER_SCHEMA
        )

    def shares(self, blocks: DataFrame, before: np.ndarray, fit: FitSpec) -> DataFrame:
        """Solve the user factors and return each task's partial normal equations per movie."""
        shared = self._spark.sparkContext.broadcast((self._ids[None], before[None]))
        return self._shares(blocks, shared, before.shape[1], [fit])

    def errors(
        self,
        blocks: DataFrame,
        before: np.ndarray,
        after: np.ndarray,
        fits: Sequence[FitSpec],
    ) -> list[HeldOutErrors]:
        """Compute held-out errors. Cells are co-located with their users, so no join is needed."""
        shared = self._spark.sparkContext.broadcast(np.concatenate([before, after]))
        blocks = blocks.coalesce(self._tasks(before.shape[2] * len(fits)))
        task_errors = blocks.mapInArrow(
            partial(_compute_partition_errors, shared, fits), _ERRORS_SCHEMA
        )
        fit_ids, *sums = (column.to_numpy() for column in task_errors.toArrow().columns)
        shared.destroy()
        totals = (
            (math.fsum(column[fit_ids == i]) for column in sums)
            for i in range(len(fits))
        )
        return [HeldOutErrors(*total) for total in totals]

    def _iterate(
        self, movies: DataFrame, rank: int, fits: Sequence[FitSpec]
    ) -> Iterator[Sequence[IterationState]]:
        broadcast_limit = max_broadcast_movies(self._spark, rank) // max(
            self.movies_per_task, 1
        )
        agg_limit = max_preaggregated_movies(rank) // max(
            self._summed_movies(rank, MIN_TASKS), 1
        )
        size = max(1, min(broadcast_limit, agg_limit))
        runs = [
            self._advance(movies, rank, fits[i : i + size])
            for i in range(0, len(fits), size)
        ]
        return (list(chain(*states)) for states in zip(*runs))

    def _advance(
        self, movies: DataFrame, rank: int, fits: Sequence[FitSpec]
    ) -> Iterator[list[IterationState]]:
        """Yield iteration states for a group of fits, updating all of them in each pass."""
        before = np.stack([self.by_place(movies.toArrow(), rank)] * len(fits))
        while True:
            solutions = self._solve_movies(before, fits)
            after = np.stack([self.by_place(movies, rank) for movies in solutions])
            get_errors = cache(partial(self.errors, self.blocks, before, after, fits))
            yield [
                IterationState(
                    *sum_solution_metrics(movies),
                    model=partial(self._model, before[i], movies, fits[i]),
                    held_out_errors=lambda i=i, get_errors=get_errors: get_errors()[i],
                )
                for i, movies in enumerate(solutions)
            ]
            before = after

    def _solve_movies(
        self, before: np.ndarray, fits: Sequence[FitSpec]
    ) -> list[pa.Table]:
        n_fits, _, rank = before.shape
        shared = self._broadcast_for_pass(before)
        n_tasks = self._solvers(rank, n_fits)
        partials = self._shares(self.blocks, shared, rank, fits)
        solutions = solve_partials(
            partials, rank, [fit.reg for fit in fits], n_tasks
        ).toArrow()
        shared.destroy()
        movie_indices, fit_ids = np.divmod(solutions["id"], n_fits)
        solutions = solutions.append_column("movie_id", [self._ids[movie_indices]])
        return [solutions.filter(fit_ids == fit_id) for fit_id in range(n_fits)]

    def _broadcast_for_pass(self, before: np.ndarray) -> Broadcast:
        """Broadcast the movie factors with an id per (fit, movie), interleaved across fits."""
        n_movies, n_fits = len(self._ids), len(before)
        partial_ids = np.arange(n_movies * n_fits).reshape(n_movies, n_fits).T
        return self._spark.sparkContext.broadcast((partial_ids, before))

    def _solvers(self, rank: int, n_fits: int) -> int:
        return max(
            MIN_TASKS, min(self._tasks(rank * n_fits) // 2, len(self._ids) * n_fits)
        )

    def _shares(
        self, blocks: DataFrame, shared: Broadcast, rank: int, fits: Sequence[FitSpec]
    ) -> DataFrame:
        n_tasks = self._tasks(rank * len(fits))
        indexed_fits = list(enumerate(fits))
        n_slices = self._slices(n_tasks, len(fits))
        coalesced = blocks.coalesce(n_slices)
        n_summed = self._summed_movies(rank, n_slices)
        groups = (
            [[fit] for fit in indexed_fits] if n_slices < n_tasks else [indexed_fits]
        )
        kernels = (
            partial(_compute_movie_partials, shared, dict(group), n_summed)
            for group in groups
        )
        return reduce(
            DataFrame.union, (coalesced.mapInArrow(k, PARTIAL_SCHEMA) for k in kernels)
        )

    def _slices(self, n_tasks: int, n_fits: int) -> int:
        """Return the fewest slices that keep cores busy with a task per fit, up to ``n_tasks``."""
        cores = min(n_tasks, self._spark.sparkContext.defaultParallelism)
        for n_slices in range(self._tasks(work_per_rating=0), n_tasks):
            duration = math.ceil(n_slices * n_fits / cores) * math.ceil(
                self.partitions / n_slices
            )
            if self.partitions * n_fits >= MIN_BUSY_SHARE * cores * duration:
                return n_slices
        return n_tasks

    def _summed_movies(self, rank: int, n_tasks: int) -> int:
        """Count movies to pre-aggregate. With few ratings per task, raw cells shuffle less data."""
        return min(
            np.count_nonzero(self._counts > n_tasks * rank / 4),
            max_preaggregated_movies(rank),
        )

    def _model(
        self, before: np.ndarray, solution: pa.Table, fit: FitSpec
    ) -> FactorModel:
        movies = self._spark.createDataFrame(
            solution.select(["movie_id", "n_ratings", "features"])
        )
        return FactorModel(
            self.users(self.blocks, before, fit), movies, before.shape[1]
        )

    def _tasks(self, work_per_rating: int) -> int:
        n_ratings = self._n_ratings
        cores = self._spark.sparkContext.defaultParallelism
        useful_tasks = n_ratings * work_per_rating // MIN_WORK_PER_TASK
        return max(
            MIN_TASKS,
            math.ceil(n_ratings / MAX_RATINGS_PER_TASK),
            min(useful_tasks, cores),
        )


class _Block(NamedTuple):
    """Cells sorted by user. ``users`` and ``movies`` are indices; ``by_movie`` is a sort index.

    The three cell sums have low cardinality, so they are dictionary-encoded: ``kinds`` indexes the
    distinct ``sums``. With downcast integers, a cached cell takes about 12 bytes.

    ``lead`` is the first user id in the block's partition. If a task holds only a subset of the
    catalogue's vectors, ``vector_rows`` maps each movie index to its row in that subset.
    """

    user_ids: np.ndarray
    sums: np.ndarray
    kinds: np.ndarray
    users: np.ndarray
    movies: np.ndarray
    parts: np.ndarray
    by_movie: np.ndarray
    tail_ids: np.ndarray
    lead: int
    parcel: pa.StructArray | None = None
    tail_vectors: np.ndarray | None = None
    vector_rows: np.ndarray | None = None

    def rows_of(self, movies: np.ndarray) -> np.ndarray:
        """Map movie indices to rows of the matrix returned by :meth:`with_tail`."""
        if self.vector_rows is None:
            return movies
        rows = self.vector_rows.take(movies, mode="clip")
        if len(self.tail_ids):
            # Tail movies have the highest indices, and their vectors follow the task's last row.
            last_catalogue_index = int(self.movies.max()) - len(self.tail_ids)
            rows += np.maximum(movies.astype(np.intp) - last_catalogue_index, 0)
        return rows

    def with_tail(self, vectors: np.ndarray, is_after: bool = False) -> np.ndarray:
        """Return the catalogue vectors with the block's tail movie vectors appended."""
        if not len(self.tail_ids):
            return vectors
        tail = self.tail_vectors.reshape(len(self.tail_ids), -1, vectors.shape[1])
        return np.vstack([vectors, tail[:, int(is_after)]])

    def select(self, indexer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the users, movies and sums of the cells selected by a mask or index array."""
        indexer = (
            np.flatnonzero(indexer)
            if indexer.dtype == bool
            else indexer.astype(np.intp)
        )
        sums = self.sums.take(self.kinds.take(indexer), axis=0)
        return self.users.take(indexer), self.movies.take(indexer), sums


def _find_indices(ids: np.ndarray, lookup_ids: pa.ChunkedArray) -> np.ndarray:
    order = np.argsort(ids)
    return order[np.searchsorted(ids[order], lookup_ids)]


def _downcast_unsigned(naturals: np.ndarray | pa.Array | pa.ChunkedArray) -> np.ndarray:
    naturals = np.asarray(naturals)
    return naturals.astype(np.min_scalar_type(naturals.max()))


def _pack_blocks(
    movie_ids: np.ndarray, cells_per_block: int, batches: Batches
) -> Batches:
    """Serialize cells sorted by user into one row per block, without splitting any user."""

    def pack(cells: pa.Table) -> pa.RecordBatch:
        cells = cells.take(
            np.lexsort([cells[key] for key in ("part", "movie_id", "user_id")])
        )
        user_ids, users = np.unique(cells["user_id"], return_inverse=True)
        tail_ids = np.sort(np.setdiff1d(cells["movie_id"].unique(), movie_ids)).astype(
            np.int64
        )
        movies = _find_indices(np.append(movie_ids, tail_ids), cells["movie_id"])
        encoded = pack_rows(
            np.column_stack(cells.select(CELL_SUM_COLUMNS).columns)
        ).dictionary_encode()
        by_movie = np.argsort(_downcast_unsigned(movies), kind="stable")
        int_arrays = map(
            _downcast_unsigned,
            (encoded.indices, users, movies, cells["part"], by_movie),
        )
        block = user_ids, unpack_rows(encoded.dictionary), *int_arrays, tail_ids
        metadata = {
            "first_user": [int(user_ids[0])],
            "tail_ids": to_lists(tail_ids[None]),
        }
        return pa.record_batch(
            {"lead": [lead_user_id], **metadata, "block": [pickle.dumps(block)]}
        )

    buffer = []
    for batch in batches:
        if not buffer:
            lead_user_id = batch["user_id"][0].as_py()
        if sum(map(len, buffer)) >= cells_per_block:
            last_user_id = buffer[-1]["user_id"][-1].as_py()
            split = np.searchsorted(batch["user_id"], last_user_id, side="right")
            if split < len(batch):
                yield pack(pa.Table.from_batches([*buffer, batch[:split]]))
                buffer, batch = [], batch[split:]
        buffer.append(batch)
    if buffer:
        yield pack(pa.Table.from_batches(buffer))


def unpack_blocks(batches: Batches) -> Iterator[_Block]:
    """Deserialize the blocks in a task's record batches."""
    for batch in batches:
        for row, packed in enumerate(batch["block"]):
            block = _Block(
                *pickle.loads(packed.as_buffer()), batch["lead"][row].as_py()
            )
            if "parcel" in batch.column_names:
                block = block._replace(parcel=batch["parcel"][row].values)
            if len(block.tail_ids) and "tail_vectors" in batch.column_names:
                block = block._replace(
                    tail_vectors=np.asarray(batch["tail_vectors"][row].values)
                )
            yield block


def _find_required_movies(movie_ids: np.ndarray, batches: Batches) -> Batches:
    for lead_user_id, blocks in groupby(unpack_blocks(batches), attrgetter("lead")):
        is_required = np.zeros(len(movie_ids), dtype=bool)
        for block in blocks:
            is_required[block.movies[block.movies < len(movie_ids)]] = True
        indices = np.flatnonzero(is_required)
        lead_ids = np.full(len(indices), lead_user_id)
        yield pa.record_batch(
            {"lead": lead_ids, "movie_id": movie_ids[indices], "place": indices}
        )


def _iter_blocks_with_factors(
    batches: Batches, shared: np.ndarray
) -> Iterator[tuple[_Block, np.ndarray]]:
    """Yield each block with stacked factors: ``shared`` rows, then its partition's ``parcel`` rows.

    If ``parcel`` is set, the last row is a NaN placeholder for all movies without a vector.
    """
    (n_layers, n_shared, rank), lead_user_id = shared.shape, None
    for block in unpack_blocks(batches):
        if block.parcel is None:
            yield block, shared
            continue
        if block.lead == block.user_ids[0]:
            layers, indices, features = block.parcel.flatten()
            indices, rows = np.unique(indices, return_inverse=True)
            indices = np.append(np.arange(n_shared), indices)
            lead_user_id = block.lead
            vectors = np.full((n_layers, len(indices) + 1, rank), np.nan)
            vectors[:, :n_shared] = shared
            vectors[np.asarray(layers), n_shared + rows] = to_matrix(features).reshape(
                -1, rank
            )
            vector_rows = np.full(indices.max(initial=0) + 2, len(indices))
            vector_rows[indices] = np.arange(len(indices))
        if block.lead != lead_user_id:
            raise RuntimeError(
                "A block was parted from the first block of its partition."
            )
        yield block._replace(vector_rows=vector_rows), vectors


def _solve_users(
    block: _Block, movies: np.ndarray, fit: FitSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's training mask and user factors (NaN for users with no training cells)."""
    train_mask = block.parts != fit.held_out
    user_factors = np.full((len(block.user_ids), movies.shape[1]), np.nan)
    users, movie_indices, cells = block.select(train_mask)
    movie_rows = block.rows_of(movie_indices)
    for indices, factors in solve_factors(
        users, movie_rows, cells, block.with_tail(movies), fit.reg
    ):
        user_factors[indices] = factors
    return train_mask, user_factors


def _batch_slices(start: int, stop: int, values_per_row: int) -> Iterator[slice]:
    step = max(1, SHARE_BYTES_PER_BATCH // (8 * values_per_row))
    return (slice(offset, offset + step) for offset in range(start, stop, step))


def _compute_movie_partials(
    shared: Broadcast, fits: Mapping[int, FitSpec], n_summed: int, batches: Batches
) -> Batches:
    """Pre-aggregate equations for the first ``n_summed`` movies and emit raw cells for the rest."""
    partial_ids, broadcast_factors = shared.value
    rank = broadcast_factors.shape[2]
    sums_by_fit = np.zeros((len(fits), n_summed, equations_width(rank)))
    for block, before in _iter_blocks_with_factors(batches, broadcast_factors):
        for (fit_id, fit), sums in zip(fits.items(), sums_by_fit):
            train_mask, user_factors = _solve_users(block, before[fit_id], fit)
            users, movies, cells = block.select(
                block.by_movie[train_mask.take(block.by_movie)]
            )
            split = np.searchsorted(movies, n_summed)
            for indices, rows in build_normal_equations(
                movies[:split], users[:split], cells[:split], user_factors
            ):
                sums[indices] += rows
            ids = np.append(partial_ids[fit_id], block.tail_ids)
            for chunk in _batch_slices(split, len(cells), rank + len(CELL_SUM_COLUMNS)):
                values = np.hstack([cells[chunk], user_factors[users[chunk]]])
                yield build_partials_batch(ids[movies[chunk]], values, summed=False)
    for ids, sums in zip(partial_ids[list(fits)], sums_by_fit):
        rated = np.flatnonzero(sums[:, -1])
        for chunk in _batch_slices(0, len(rated), equations_width(rank)):
            yield build_partials_batch(
                ids[rated[chunk]], sums[rated[chunk]], summed=True
            )


def _compute_user_factors(shared: Broadcast, fit: FitSpec, batches: Batches) -> Batches:
    for block, [before] in _iter_blocks_with_factors(batches, shared.value):
        train_mask, user_factors = _solve_users(block, before, fit)
        counts = np.bincount(
            block.users, block.sums[block.kinds, 0] * train_mask
        ).astype(np.int64)
        users = {
            "user_id": block.user_ids,
            "n_ratings": counts,
            "features": to_lists(user_factors),
        }
        yield pa.record_batch(users).filter(counts > 0)


def _compute_partition_errors(
    shared: Broadcast, fits: Sequence[FitSpec], batches: Batches
) -> Batches:
    """Aggregate error sums over a task's held-out cells, producing one row per fit."""
    sums_by_fit = np.zeros((len(fits), len(_ERROR_FIELDS)))
    for block, layers in _iter_blocks_with_factors(batches, shared.value):
        for fit, before, after, sums in zip(fits, *np.split(layers, 2), sums_by_fit):
            train_mask, user_factors = _solve_users(block, before, fit)
            users, movies, cells = block.select(~train_mask)
            movie_factors = block.with_tail(after, is_after=True)[block.rows_of(movies)]
            predictions = np.vecdot(user_factors[users], movie_factors)
            is_scored = ~np.isnan(predictions)
            (n, total, squares), predictions = (
                cells[is_scored].T,
                predictions[is_scored],
            )
            squared_error = squares - predictions * (2 * total - predictions * n)
            sums += [
                values.sum()
                for values in (cells[:, 0], n, total, squares, squared_error)
            ]
    yield pa.record_batch(
        [np.arange(len(fits)), *sums_by_fit.T], ["fit", *_ERROR_FIELDS]
    )
