"""Base rating matrix for alternating least squares (ALS), with its settings and result types."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sequence, transform

from reelgrove.functions.draws import DEFAULT_SEED, uniform
from reelgrove.operators.recommender.factors import FactorModel
from reelgrove.operators.recommender.fitting import DEFAULT_REG

NO_HOLDOUT = -1


class AlsSettings(NamedTuple):
    """ALS hyperparameters: factor dimension, number of iterations and regularisation."""

    rank: int = 20
    iterations: int = 15
    reg: float = DEFAULT_REG


class FitSpec(NamedTuple):
    """Regularisation and held-out part for one of several fits that share a rank."""

    reg: float
    held_out: int = NO_HOLDOUT


class HeldOutErrors(NamedTuple):
    """Sums over held-out ratings. All fields except ``n_rows`` cover only the scored ratings."""

    n_rows: float
    n_scored: float
    total: float
    squares: float
    squared_error: float

    @property
    def rmse(self) -> float | None:
        """The RMSE over all held-out rows, or None if no row was scored."""
        return (
            math.sqrt(max(self.squared_error, 0) / self.n_rows)
            if self.n_scored
            else None
        )

    def rmse_of_constant(self, prediction: float) -> float | None:
        """Return the RMSE of predicting the same constant for every scored row."""
        squared_error = self.squares - prediction * (
            2 * self.total - prediction * self.n_scored
        )
        return self._replace(squared_error=squared_error).rmse


class IterationState(NamedTuple):
    """The state after one iteration. The model and its held-out errors are computed lazily."""

    n_ratings: int
    squared_error: float
    penalty: float
    model: Callable[[], FactorModel]
    held_out_errors: Callable[[], HeldOutErrors]

    @property
    def train_rmse(self) -> float:
        """The root mean squared error of the training ratings."""
        return math.sqrt(self.squared_error / max(self.n_ratings, 1))

    @property
    def loss(self) -> float:
        """The per-rating mean of squared error plus ``reg`` times both factors' squared norms."""
        return (self.squared_error + self.penalty) / max(self.n_ratings, 1)


class RatingMatrix(ABC):
    """Valid ratings, partitioned once and reused for any number of fits.

    Every rating belongs to a numbered part, such as its fold, and a fit may hold one part out. This
    lets all cross-validation folds and all hyperparameter trials share one layout.
    """

    movie_ids: DataFrame
    blocks: DataFrame

    def fit(
        self, settings: AlsSettings, held_out: int = NO_HOLDOUT, **options
    ) -> IterationState:
        """Return the state after ``settings.iterations`` iterations. See `iterate` for options."""
        [final_state] = self.fit_each(settings, [held_out], **options)
        return final_state

    def fit_each(
        self, settings: AlsSettings, held_out: Sequence[int], **options
    ) -> Sequence[IterationState]:
        """Like :meth:`fit`, but with one fit per held-out part, sharing passes over the data."""
        if settings.iterations < 1:
            raise ValueError("At least one iteration is needed.")
        fits = [FitSpec(settings.reg, part) for part in held_out]
        iterations = self.iterate_together(settings.rank, fits, **options)
        return next(islice(iterations, settings.iterations - 1, None))

    def iterate(self, rank: int, reg: float, **options) -> Iterator[IterationState]:
        """Run :meth:`iterate_together` for a single fit on all ratings."""
        return (
            state for [state] in self.iterate_together(rank, [FitSpec(reg)], **options)
        )

    def iterate_together(
        self,
        rank: int,
        fits: Sequence[FitSpec],
        seed: int = DEFAULT_SEED,
        start: DataFrame | None = None,
    ) -> Iterator[Sequence[IterationState]]:
        """Yield ALS iterations indefinitely, each updating user factors and then movie factors.

        The fits run in lockstep, and each gives the same results as it would alone. Movies are
        warm-started from their vector in ``start``. The rest are initialised near the first axis,
        which then captures the mean rating, with noise seeded by the movie id.
        """
        if rank < 1 or min(fit.reg for fit in fits) <= 0:
            raise ValueError("Rank and regularisation must be positive.")

        def init_component(axis: Column) -> Column:
            return (axis == 1).cast("int") + (
                uniform(seed, "movie_id", axis) - 0.5
            ) / rank**0.5

        features = transform(sequence(lit(1), lit(rank)), init_component)
        movies = self.movie_ids
        if start is not None:
            movies = movies.join(
                start.select("movie_id", "features"), "movie_id", "left"
            )
            features = coalesce(col("features").cast("array<double>"), features)
        movies = movies.select("movie_id", features.alias("features"))
        return self._iterate(movies, rank, fits)

    @abstractmethod
    def _iterate(
        self, movies: DataFrame, rank: int, fits: Sequence[FitSpec]
    ) -> Iterator[Sequence[IterationState]]:
        """Yield ALS iterations starting from the given movie factors."""
