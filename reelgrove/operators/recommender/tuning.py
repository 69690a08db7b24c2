"""Hyperparameter tuning and evaluation of the recommender on held-out ratings."""

import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, when

from reelgrove.functions.draws import DEFAULT_SEED
from reelgrove.operators.ratings import filter_valid_ratings
from reelgrove.operators.recommender.als import rating_layouts, rating_matrix
from reelgrove.operators.recommender.factors import FactorModel, predict
from reelgrove.operators.recommender.matrix import (
    AlsSettings,
    FitSpec,
    IterationState,
    RatingMatrix,
)
from reelgrove.operators.splits import (
    FOLDS,
    HOLDOUTS,
    fold_column,
    union_splits,
    with_user_position,
)
from reelgrove.operators.tuning import (
    TrialResult,
    HyperparameterSearch,
    mean_ignoring_nulls,
)
from reelgrove.sources.scratch import materialize
from reelgrove.sources.tables import create_local_df

# Standard search spaces: single-parameter sweeps around a baseline, and the full grid.
ALS_SWEEP_BASE = AlsSettings(rank=10, iterations=10, reg=0.1)
ALS_SWEEPS = {
    "rank": (5, 10, 15, 20, 50, 100),
    "iterations": (5, 10, 15, 20, 25),
    "reg": (0.05, 0.1, 1.0, 5.0, 10.0),
}
ALS_GRID = {
    "rank": (5, 10, 15, 20, 25),
    "iterations": (5, 10, 15, 20, 25),
    "reg": (0.05, 0.1, 1.0, 5.0, 10.0),
}

RATING_COLUMNS = ("line_id", "user_id", "movie_id", "rating")
_VALIDATION_SPLIT_ID = 1


class AlsSearch(HyperparameterSearch):
    """ALS search that fits on the train split and scores trials by RMSE over all validation rows.

    A fit with fewer iterations is a prefix of a longer one, so one run per rank and regularisation
    covers all iteration counts. ``train_ms`` is the run's cumulative time up to the trial's
    iteration count. In a grid search, runs of the same rank also share passes over the ratings.
    """

    settings_type = AlsSettings
    settings_schema = "rank int, iterations int, reg double"
    metric_name = "rmse"
    maximize = False

    def __init__(
        self,
        spark: SparkSession,
        matrix_for_rank: Callable[[int], RatingMatrix],
        log_path: str | None,
        seed: int,
    ):
        super().__init__(spark, log_path)
        self._layout_for = matrix_for_rank
        self._seed = seed
        self._lowest_rmse = math.inf
        self._leader: dict[AlsSettings, IterationState] = {}

    def model(self, settings: AlsSettings) -> FactorModel:
        """Return a trial's model. The best fit of this search is cached; others are refitted."""
        if settings in self._leader:
            return self._leader[settings].model()
        matrix = self._layout_for(settings.rank)
        return matrix.fit(settings, _VALIDATION_SPLIT_ID, seed=self._seed).model()

    def _family(self, settings: AlsSettings, share_passes: bool) -> tuple:
        return (settings.rank,) if share_passes else (settings.rank, settings.reg)

    def _run_family(self, trial_group: list[AlsSettings]) -> list[TrialResult]:
        rank = trial_group[0].rank
        regs = sorted({settings.reg for settings in trial_group})
        iteration_counts = [settings.iterations for settings in trial_group]
        if min(iteration_counts) < 1:
            raise ValueError("At least one iteration is needed.")
        timing_mode = "shared" if len(regs) > 1 else "alone"
        fits = [FitSpec(reg, _VALIDATION_SPLIT_ID) for reg in regs]
        iterations = self._layout_for(rank).iterate_together(rank, fits, self._seed)
        results, train_seconds = {}, 0.0
        for iteration in range(1, max(iteration_counts) + 1):
            start_time = time.perf_counter()
            states = next(iterations)
            train_seconds += time.perf_counter() - start_time
            for reg, state in zip(regs, states):
                if (settings := AlsSettings(rank, iteration, reg)) in trial_group:
                    rmse = self._validate(settings, state)
                    results[settings] = TrialResult(
                        rmse, int(1000 * train_seconds), timing_mode
                    )
        return [results[settings] for settings in trial_group]

    def _validate(self, settings: AlsSettings, state: IterationState) -> float | None:
        rmse = state.held_out_errors().rmse
        with self._lock:
            if rmse is not None and rmse < self._lowest_rmse:
                self._lowest_rmse, self._leader = rmse, {settings: state}
        return rmse


@contextmanager
def als_search(
    ratings: DataFrame, log_path: str | None = None, seed: int = DEFAULT_SEED
) -> Iterator[AlsSearch]:
    """Yield a search over valid ratings with a ``split`` column. Test rows are excluded."""
    part = when(col("split") == "validation", _VALIDATION_SPLIT_ID).otherwise(0)
    with rating_layouts(
        union_splits(ratings, "train", "validation"), part
    ) as matrix_for_rank:
        yield AlsSearch(ratings.sparkSession, matrix_for_rank, log_path, seed)


def cross_validate_als(
    ratings: DataFrame, settings: AlsSettings = AlsSettings(), folds: int = FOLDS
) -> DataFrame:
    """Return the RMSE on each contiguous fold of a rating log, training on the other folds.

    ``baseline_rmse`` is the RMSE of predicting the mean training rating for the same scored rows.
    """
    valid_df = filter_valid_ratings(ratings).withColumn(
        "fold", fold_column(ratings, folds)
    )
    fold_ids = range(1, folds + 1)
    train_means = valid_df.agg(
        *(avg(when(valid_df.fold != fold, valid_df.rating)) for fold in fold_ids)
    ).first()

    def evaluate_fold(fold: int, state: IterationState) -> tuple:
        errors = state.held_out_errors()
        baseline_rmse = errors.rmse_of_constant(train_means[fold - 1] or 0.0)
        return (
            fold,
            int(errors.n_rows),
            int(errors.n_scored),
            errors.rmse,
            baseline_rmse,
        )

    with rating_matrix(valid_df, settings.rank, part=valid_df.fold) as matrix:
        results = list(
            map(evaluate_fold, fold_ids, matrix.fit_each(settings, fold_ids))
        )
    mean_rmse = mean_ignoring_nulls(rmse for *_, rmse, _ in results)
    return create_local_df(
        ratings.sparkSession,
        [(*result, mean_rmse) for result in results],
        "fold int, n_test bigint, n_scored bigint, rmse double, baseline_rmse double, "
        "mean_rmse double",
    )


def predict_holdouts(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Predict each standard holdout's valid test ratings with a model trained on its base set."""
    part_ids = {name: part for part, name in enumerate(HOLDOUTS, 1)}
    part_exprs = (
        when(col("user_position").between(*HOLDOUTS[name]), part_ids[name])
        for name in HOLDOUTS
    )
    valid_df = filter_valid_ratings(with_user_position(ratings.select(*RATING_COLUMNS)))
    split_df = valid_df.select(
        *RATING_COLUMNS, coalesce(*part_exprs, lit(0)).alias("part")
    )
    split_df = materialize(split_df, "holdouts")

    def predict_holdout(name: str, state: IterationState) -> DataFrame:
        test_df = split_df.filter(split_df.part == part_ids[name])
        return predict(
            state.model().materialized(), test_df, keep_unscored=True
        ).select(
            lit(name).alias("set_name"),
            *RATING_COLUMNS,
            col("prediction").isNotNull().alias("is_scored"),
            "prediction",
        )

    with rating_matrix(split_df, settings.rank, part=split_df.part) as matrix:
        states = matrix.fit_each(settings, list(part_ids.values()))
        return reduce(DataFrame.union, map(predict_holdout, part_ids, states))
