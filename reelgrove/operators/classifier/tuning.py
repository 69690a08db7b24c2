"""Hyperparameter tuning and cross-validation for the page classifier."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelgrove.functions.draws import DEFAULT_SEED
from reelgrove.operators.classifier.features import build_category_dictionary
from reelgrove.operators.classifier.training import (
    FittedTree,
    TreeSettings,
    train_tree,
    build_training_examples,
)
from reelgrove.operators.classifier.trees import auc
from reelgrove.operators.splits import FOLDS, fold_column, union_splits
from reelgrove.operators.tuning import (
    DEFAULT_PARALLELISM,
    TrialResult,
    ParameterLists,
    HyperparameterSearch,
    mean_ignoring_nulls,
)
from reelgrove.session import cached, run_concurrently
from reelgrove.sources.tables import create_local_df

# Default search spaces: single-parameter sweeps around a baseline, and the full grid.
TREE_SWEEP_BASE = TreeSettings(impurity="gini", max_depth=10, max_bins=10)
TREE_SWEEPS = {
    "impurity": ("gini", "entropy"),
    "max_depth": (3, 5, 10, 15, 20, 25),
    "max_bins": (3, 5, 10, 50, 100, 200),
}
TREE_GRID = {
    "impurity": ("gini", "entropy"),
    "max_depth": (3, 5, 10, 15, 20),
    "max_bins": (3, 5, 10, 50, 100),
}

MIN_TASKS = 2
PAGES_PER_TASK = 250_000


class TrainingSet(NamedTuple):
    """Cached training examples and their category dictionary."""

    examples: DataFrame
    dictionary: DataFrame


@contextmanager
def training_set(pages: DataFrame) -> Iterator[TrainingSet]:
    """Yield a cached, reusable training set built from materialized, typed, labeled pages.

    Spark samples each partition to choose bin boundaries, so partitioning and row order are derived
    from the data alone. This makes training independent of the storage layout and cluster size.
    """
    num_partitions = max(MIN_TASKS, math.ceil(pages.count() / PAGES_PER_TASK))
    dictionary = build_category_dictionary(pages)
    examples = build_training_examples(pages, dictionary).repartition(
        num_partitions, "line_id"
    )
    with cached(examples.sortWithinPartitions("line_id")) as examples:
        examples.count()
        yield TrainingSet(examples, dictionary)


class TreeSearch(HyperparameterSearch):
    """Decision tree hyperparameter search using a training set's ``split`` column.

    Each trial trains its own tree and is scored by validation AUC.
    """

    settings_type = TreeSettings
    settings_schema = "impurity string, max_depth int, max_bins int"
    metric_name = "auc"
    maximize = True

    def __init__(
        self, examples: DataFrame, log_path: str | None = None, seed: int = DEFAULT_SEED
    ):
        super().__init__(examples.sparkSession, log_path)
        self._examples, self._seed = examples, seed

    def grid_and_refit(
        self,
        param_grid: ParameterLists = TREE_GRID,
        parallelism: int = DEFAULT_PARALLELISM,
    ) -> tuple[FittedTree, DataFrame]:
        """Run a grid search, then refit on train and validation data with the best settings."""
        best_settings, trials = self.grid(param_grid, parallelism)
        train_val_df = union_splits(self._examples, "train", "validation")
        return train_tree(train_val_df, best_settings, self._seed), trials

    def _run_family(self, settings_group: list[TreeSettings]) -> Iterator[TrialResult]:
        train_df, val_df = (
            union_splits(self._examples, name) for name in ("train", "validation")
        )
        for settings in settings_group:
            tree = train_tree(train_df, settings, self._seed)
            yield TrialResult(tree.auc(val_df), tree.train_ms)


def cross_validate_tree(
    pages: DataFrame, settings: TreeSettings = TreeSettings(), folds: int = FOLDS
) -> DataFrame:
    """Cross-validate a tree on contiguous folds of typed, labeled pages and report AUC per fold."""
    with training_set(pages.withColumn("fold", fold_column(pages, folds))) as (
        examples,
        _,
    ):

        def evaluate_fold(fold: int) -> tuple:
            tree = train_tree(examples.filter(col("fold") != fold), settings)
            tp, fp, tn, fn, fold_auc = auc(
                tree.predict(examples.filter(col("fold") == fold))
            ).first()
            return fold, tp + fp + tn + fn, tp + fn, tp, tn, fold_auc

        results = run_concurrently(
            pages.sparkSession, evaluate_fold, range(1, folds + 1), folds
        )
    mean_auc = mean_ignoring_nulls(fold_auc for *_, fold_auc in results)
    return create_local_df(
        pages.sparkSession,
        [(*result, mean_auc) for result in results],
        "fold int, n_test bigint, n_evergreen bigint, tp bigint, tn bigint, auc double, "
        "mean_auc double",
    )
