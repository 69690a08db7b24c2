"""Streaming jobs that serve, monitor and retrain the recommender."""

import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from reelgrove.functions.dates import utc_day
from reelgrove.operators.partitioning import lookup_join
from reelgrove.operators.ratings import filter_valid_ratings
from reelgrove.operators.recommender.als import rating_matrix
from reelgrove.operators.recommender.factors import (
    FactorModel,
    aggregate_prediction_errors,
    get_factor_rank,
)
from reelgrove.operators.recommender.fitting import (
    DEFAULT_REG,
    sum_normal_equations,
    solve_equation_sums,
)
from reelgrove.operators.recommender.lists import (
    RESPONSE_SCHEMA,
    DEFAULT_TOP_K,
    USERS_FOR_MOVIE,
    answer_requests,
    recommend_users,
    find_unanswered_requests,
)
from reelgrove.operators.recommender.matrix import AlsSettings
from reelgrove.session import cached
from reelgrove.sources.catalogue import load_titles
from reelgrove.sources.incremental import IncrementalTable
from reelgrove.sources.scratch import ScratchSlot
from reelgrove.sources.tables import SCHEMAS, TableSource, as_table
from reelgrove.sources.versions import VersionedOutput
from reelgrove.streaming.feeds import StreamHandle, start_foreach_batch


def responses_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the responses table. ``model_version`` is null for responses from a static model."""
    return IncrementalTable(
        spark, f"{output}/answers", f"{RESPONSE_SCHEMA}, model_version bigint"
    )


def unanswered_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table of unanswered requests, with their original columns and a ``reason``."""
    schema = f"{SCHEMAS['rec_requests']}, reason string"
    return IncrementalTable(spark, f"{output}/unanswered", schema)


def serve_requests(
    requests: DataFrame,
    model: FactorModel,
    movies: TableSource,
    output: str,
    k: int = DEFAULT_TOP_K,
    every: str | None = None,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> StreamHandle:
    """Append each request to ``answers`` or ``unanswered`` once, even if late or duplicated."""
    titles = _load_stream_titles(
        requests.sparkSession, movies, output, strict, encoding
    )
    return _serve(requests, lambda _: model, lambda: None, titles, output, k, every)


def serve_from_newest(
    requests: DataFrame,
    trainer_output: str,
    movies: TableSource,
    output: str,
    k: int = DEFAULT_TOP_K,
    every: str | None = None,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> StreamHandle:
    """Like :func:`serve_requests`, but serve each batch with the latest :func:`retrain` model.

    The two queries share only the ``models`` directory, so serving never blocks on training. At
    least one model must exist; until then, requests remain unconsumed at the source.
    """
    spark = requests.sparkSession
    versions = model_versions(spark, trainer_output)
    if not versions.complete():
        raise FileNotFoundError(
            f"The trainer at {trainer_output} has not finished a model yet."
        )

    def load_model(version: int) -> FactorModel:
        return FactorModel.load(spark, versions.complete()[version])

    titles = _load_stream_titles(spark, movies, output, strict, encoding)
    return _serve(
        requests, load_model, lambda: max(versions.complete()), titles, output, k, every
    )


def model_versions(spark: SparkSession, output: str) -> VersionedOutput:
    """Return the versioned store of models published by :func:`retrain`."""
    return VersionedOutput(spark, f"{output}/models")


def retrain(
    ratings: DataFrame,
    output: str,
    settings: AlsSettings = AlsSettings(),
    every: str | None = None,
) -> StreamHandle:
    """Append valid ratings to ``log`` and publish a ``models`` version per non-empty batch.

    ``every`` is therefore the retraining interval, even if few ratings arrive. Each fit runs all
    iterations on the full log, warm-starting from the latest movie factors if their rank matches.
    """
    spark = ratings.sparkSession
    ratings_log = IncrementalTable(spark, f"{output}/log", SCHEMAS["ratings"])
    models = model_versions(spark, output)

    def load_latest_movie_factors() -> DataFrame | None:
        model_dirs = models.known()
        latest = (
            FactorModel.load(spark, model_dirs[max(model_dirs)]) if model_dirs else None
        )
        return latest.movies if latest and latest.rank == settings.rank else None

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in models.known() or batch.isEmpty():
            return
        ratings_log.add(batch, batch_id)
        with models.publish(version) as model_dir, rating_matrix(
            ratings_log.read(), settings.rank
        ) as matrix:
            fitted = matrix.fit(settings, start=load_latest_movie_factors())
            metrics = {"n_ratings": fitted.n_ratings, "train_rmse": fitted.train_rmse}
            fitted.model().in_single_precision().save(
                model_dir, {**settings._asdict(), **metrics}
            )

    return StreamHandle(
        start_foreach_batch(
            filter_valid_ratings(ratings), output, process_batch, every
        ),
        {"log": ratings_log},
    )


def daily_errors_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table of sums per UTC ``day`` that ``rmse_columns`` uses for RMSE and coverage."""
    sum_cols = ("n_rows", "n_scored", "squared_error")
    return IncrementalTable(
        spark,
        f"{output}/days",
        "day date, n_rows bigint, n_scored bigint, squared_error double",
        lambda df: df.groupBy("day").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        ),
    )


def track_daily_errors(
    ratings: DataFrame, model: FactorModel, output: str, every: str | None = None
) -> StreamHandle:
    """Aggregate errors into ``days``. With no watermark, late rows count on their event date."""
    daily_errors = daily_errors_table(ratings.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        errors = aggregate_prediction_errors(
            model, batch, utc_day(col("ts")).alias("day")
        )
        daily_errors.add(errors, batch_id, is_merged=True)

    return StreamHandle(
        start_foreach_batch(
            filter_valid_ratings(ratings), output, process_batch, every
        ),
        {"days": daily_errors},
    )


def user_factors_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table of each user's latest factors, i.e. those fitted to the most ratings."""

    def get_latest_factors(users: DataFrame) -> DataFrame:
        features = max_by("features", "n_ratings").alias("features")
        return users.groupBy("user_id").agg(
            F.max("n_ratings").alias("n_ratings"), features
        )

    schema = "user_id bigint, n_ratings bigint, features array<double>"
    return IncrementalTable(spark, f"{output}/users", schema, get_latest_factors)


def track_user_factors(
    ratings: DataFrame,
    movie_factors: TableSource,
    output: str,
    reg: float = DEFAULT_REG,
    every: str | None = None,
) -> StreamHandle:
    """Incrementally fit ``users`` to all ratings received, holding the movie factors fixed.

    Each user's state is the running sum of their normal equations, so its size is independent of
    their rating count. Each batch solves and upserts only the users it updated.
    """
    users = user_factors_table(ratings.sparkSession, output)
    movie_factors_df = as_table(ratings.sparkSession, movie_factors, "movie_factors")
    vectors = movie_factors_df.select("movie_id", "features")
    joined = lookup_join(filter_valid_ratings(ratings), vectors, "movie_id")
    equation_sums = joined.groupBy("user_id").agg(
        sum_normal_equations(get_factor_rank(vectors))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not users.add(
            solve_equation_sums(batch, "user_id", reg), batch_id, is_merged=True
        ):
            _force_state_commit(batch)

    return StreamHandle(
        start_foreach_batch(equation_sums, output, process_batch, every, "update"),
        {"users": users},
    )


class _TopUsersCache:
    """Lazy cache of one model's top-k users per requested movie. Each movie is ranked only once.

    Precomputing every ranking would cost O(users * movies).
    """

    def __init__(self, model: FactorModel, k: int, slot: ScratchSlot):
        self._model, self._k, self._slot = model, k, slot
        self._known: DataFrame | None = None

    def covering(self, requests: DataFrame) -> DataFrame:
        """Compute rankings for any uncached movies in ``requests`` and return the full cache."""
        requested_ids = (
            requests.filter(col("choice") == USERS_FOR_MOVIE)
            .select("movie_id")
            .distinct()
        )
        uncached = self._model.movies.join(requested_ids, "movie_id", "left_semi")
        if self._known is not None:
            uncached = uncached.join(self._known, "movie_id", "left_anti")
            if uncached.isEmpty():
                return self._known
        top_users = recommend_users(replace(self._model, movies=uncached), self._k)
        self._known = self._slot.replace(
            top_users if self._known is None else self._known.union(top_users)
        )
        return self._known


def _serve(
    requests: DataFrame,
    load_model: Callable[[int | None], FactorModel],
    get_latest_version: Callable[[], int | None],
    titles: DataFrame,
    output: str,
    k: int,
    every: str | None,
) -> StreamHandle:
    responses = responses_table(requests.sparkSession, output)
    unanswered = unanswered_table(requests.sparkSession, output)
    cache_slot = ScratchSlot(requests.sparkSession, "movie-lists")

    @lru_cache(maxsize=1)
    def get_model_and_cache(version: int | None) -> tuple[FactorModel, _TopUsersCache]:
        model = load_model(version)
        return model, _TopUsersCache(model, k, cache_slot)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.count():
                version = get_latest_version()
                model, top_users_cache = get_model_and_cache(version)
                responses_df = answer_requests(
                    model, batch, titles, k, top_users_cache.covering(batch)
                )
                responses_df = responses_df.withColumn(
                    "model_version", lit(version).cast("bigint")
                )
                responses.add(responses_df, batch_id)
                # Read back the stored responses: after a restart, they may be from an older model.
                unanswered.add(
                    find_unanswered_requests(batch, responses.read_batch(batch_id)),
                    batch_id,
                )

    deduplicated_requests = requests.dropDuplicates(["request_id"])
    query = start_foreach_batch(deduplicated_requests, output, process_batch, every)
    return StreamHandle(query, {"answers": responses, "unanswered": unanswered})


def _load_stream_titles(
    spark: SparkSession, movies: TableSource, output: str, strict: bool, encoding: str
) -> DataFrame:
    """Load titles with a unique quarantine path, since each stream start rereads the catalogue."""
    return load_titles(
        spark, movies, f"{output}/quarantine/{uuid.uuid4().hex}", strict, encoding
    )


def _force_state_commit(batch: DataFrame) -> None:
    """Evaluate the batch so that Spark commits its state, even if its output is already stored."""
    batch.write.format("noop").mode("append").save()
