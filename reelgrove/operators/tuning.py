"""Shared hyperparameter search utilities: trial generation, checkpointing and model selection."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, when, xxhash64

from reelgrove.operators.splits import random_split
from reelgrove.session import run_concurrently
from reelgrove.sources.incremental import IncrementalTable
from reelgrove.sources.tables import create_local_df
from reelgrove.sources.versions import VersionedOutput

DEFAULT_PARALLELISM = 10

logger = logging.getLogger(__name__)

ParameterLists = Mapping[str, Sequence]


class TrialResult(NamedTuple):
    """A trial's validation metric (None if undefined) and training time.

    ``timing`` indicates which training times are comparable: ``alone`` for an isolated fit,
    ``concurrent`` for a fit run in parallel with others, and ``shared`` for fits that share passes
    over the data and report their combined time.
    """

    metric: float | None
    train_ms: int
    timing: str = "alone"


def find_best_trial(metrics: Sequence[float | None], maximize: bool) -> int:
    """Return the index of the best metric, ranking undefined metrics last.

    Ties resolve to the first index when minimizing and the last when maximizing.
    """
    valid_indices = [i for i, metric in enumerate(metrics) if metric is not None]
    if maximize:
        return max(
            reversed(valid_indices), key=metrics.__getitem__, default=len(metrics) - 1
        )
    return min(valid_indices, key=metrics.__getitem__, default=0)


def mean_ignoring_nulls(metrics: Iterable[float | None]) -> float | None:
    """Average a metric across folds, ignoring undefined values."""
    valid_metrics = [metric for metric in metrics if metric is not None]
    return fmean(valid_metrics) if valid_metrics else None


def fingerprint(df: DataFrame) -> str:
    """Return a short content hash, so that checkpoints are only reused for the same input."""
    row_count, digest = df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()
    return f"{row_count}-{(digest or 0) % 2**64:016x}"


def with_best_trial_metric(
    trials: DataFrame, column_name: str, value: float | None
) -> DataFrame:
    """Add a column set to ``value`` for the best trial and null for all others."""
    return trials.withColumn(
        column_name, when(col("is_best"), lit(value).cast("double"))
    )


def get_or_create_split(
    df: DataFrame, checkpoint_root: str, seed: int
) -> tuple[DataFrame, str]:
    """Create and save a random split, or reuse the one saved by a previous run.

    Returns the saved DataFrame and the path of the trial log for that split.
    """
    checkpoint_dir = f"{checkpoint_root}/seed-{seed}-rows-{fingerprint(df)}"
    df = random_split(df, seed=seed)
    versions = VersionedOutput(df.sparkSession, f"{checkpoint_dir}/split")
    if not versions.complete():
        with versions.publish() as path:
            df.write.parquet(path)
    split_df = df.sparkSession.read.schema(df.schema).parquet(versions.current())
    return split_df, f"{checkpoint_dir}/trials"


class HyperparameterSearch(ABC):
    """Base class for tuning one model type on one split. Each configuration is fitted only once.

    A family is a group of trials that are fitted together. If ``log_path`` is set, results are
    checkpointed as each family finishes, and a new search on the same path skips those trials.
    """

    settings_type: type[tuple]
    settings_schema: str
    metric_name: str
    maximize: bool

    def __init__(self, spark: SparkSession, log_path: str | None = None):
        self._spark = spark
        self._outcomes: dict[tuple, TrialResult] = {}
        self._lock = threading.Lock()
        result_schema = f"{self.metric_name} double, train_ms bigint, timing string"
        self._trial_schema = f"{self.settings_schema}, {result_schema}"
        self._log = (
            IncrementalTable(spark, log_path, self._trial_schema) if log_path else None
        )
        if self._log:
            for *settings, metric, train_ms, timing in self._log.read().collect():
                self._outcomes[self.settings_type(*settings)] = TrialResult(
                    metric, train_ms, timing
                )

    def trial(self, settings: tuple) -> TrialResult:
        """Run a single trial and return its validation metric and training time."""
        [result] = self._run([settings], parallelism=1, may_share=False)
        return result

    def sweep(
        self, base: tuple, sweeps: ParameterLists, parallelism: int = 1
    ) -> DataFrame:
        """Vary one parameter of ``base`` at a time, serially by default for comparable timings."""
        swept_params = [name for name, values in sweeps.items() for _ in values]
        trials = [
            base._replace(**{name: value}) for name in sweeps for value in sweeps[name]
        ]
        results = self._run(trials, parallelism, may_share=False)
        rows = [
            (i, swept_params[i], *trial, *results[i]) for i, trial in enumerate(trials)
        ]
        return self._table(rows, f"trial int, parameter string, {self._trial_schema}")

    def grid(
        self, param_grid: ParameterLists, parallelism: int = DEFAULT_PARALLELISM
    ) -> tuple[tuple, DataFrame]:
        """Run a grid search and return the best settings and a DataFrame of all trials.

        Trials are ordered with the first parameter varying slowest.
        """
        fields = self.settings_type._fields
        trials = [
            self.settings_type(*values)
            for values in product(*(param_grid[name] for name in fields))
        ]
        if not trials:
            raise ValueError("Every parameter needs at least one value.")
        results = self._run(trials, parallelism, may_share=True)
        best_index = find_best_trial(
            [result.metric for result in results], self.maximize
        )
        rows = [
            (i, *trial, *results[i], i == best_index) for i, trial in enumerate(trials)
        ]
        trials_df = self._table(
            rows, f"trial int, {self._trial_schema}, is_best boolean"
        )
        metric = self.metric_name
        return trials[best_index], trials_df.withColumnRenamed(
            metric, f"validation_{metric}"
        )

    def _family(self, settings: tuple, may_share: bool) -> Hashable:
        """Return the grouping key for trials that can be fitted together.

        Unless ``may_share`` is set, the grouping must preserve exact per-trial training times.
        """
        return settings

    @abstractmethod
    def _run_family(self, family: list[tuple]) -> Iterable[TrialResult]:
        """Fit and validate each trial in the family."""

    def _run(
        self, trials: list[tuple], parallelism: int, may_share: bool
    ) -> list[TrialResult]:
        families: dict[Hashable, list[tuple]] = {}
        for settings in dict.fromkeys(trials):
            if settings not in self._outcomes:
                families.setdefault(self._family(settings, may_share), []).append(
                    settings
                )

        def tag_timing(result: TrialResult) -> TrialResult:
            is_concurrent = (
                result.timing == "alone" and min(parallelism, len(families)) > 1
            )
            return result._replace(timing="concurrent") if is_concurrent else result

        def run_family(family: list[tuple]) -> None:
            self._record(
                dict(
                    zip(family, map(tag_timing, self._run_family(family)), strict=True)
                )
            )

        run_concurrently(self._spark, run_family, families.values(), parallelism)
        return [self._outcomes[settings] for settings in trials]

    def _record(self, results: dict[tuple, TrialResult]) -> None:
        with self._lock:
            if self._log:
                rows = [(*settings, *result) for settings, result in results.items()]
                self._log.add(self._table(rows, self._trial_schema))
            self._outcomes.update(results)
        for settings, (metric, train_ms, _) in results.items():
            logger.info(
                "%s: %s %s, fitted in %d ms",
                settings,
                self.metric_name,
                metric,
                train_ms,
            )

    def _table(self, rows: list[tuple], schema: str) -> DataFrame:
        return create_local_df(self._spark, rows, schema).coalesce(1)
