"""Jobs that train, tune, refresh and apply the movie recommender."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from reelgrove.functions.draws import DEFAULT_SEED
from reelgrove.functions.metrics import error_sums, rmse_columns
from reelgrove.operators.partitioning import lookup_join
from reelgrove.operators.ratings import summarize_ratings, filter_valid_ratings
from reelgrove.operators.recommender.als import rating_matrix
from reelgrove.operators.recommender.factors import (
    FactorModel,
    compare_models,
    aggregate_prediction_errors,
    rmse,
    get_factor_rank,
)
from reelgrove.operators.recommender.fitting import DEFAULT_REG, fold_in_users
from reelgrove.operators.recommender.lists import (
    DEFAULT_TOP_K,
    answer_requests,
    recommend_movies,
    build_requests,
    titled,
)
from reelgrove.operators.recommender.matrix import AlsSettings
from reelgrove.operators.recommender.tuning import (
    ALS_GRID,
    ALS_SWEEP_BASE,
    ALS_SWEEPS,
    RATING_COLUMNS,
    als_search,
    predict_holdouts,
)
from reelgrove.operators.splits import count_split_rows, union_splits
from reelgrove.operators.tuning import (
    DEFAULT_PARALLELISM,
    ParameterLists,
    find_best_trial,
    fingerprint,
    get_or_create_split,
    with_best_trial_metric,
)
from reelgrove.plans.run import JobRun, publishing
from reelgrove.sources.catalogue import load_titles, read_titles
from reelgrove.sources.lines import (
    LineSource,
    summarize_files,
    parse_lines,
    quarantine_rejected,
)
from reelgrove.sources.ratings import load_rating_log, parse_ratings, read_ratings
from reelgrove.sources.tables import TableSource, as_table, create_local_df
from reelgrove.sources.versions import VersionedOutput

_NO_RATINGS_MESSAGE = "There are no ratings to train on."


def recommendation_job(
    spark: SparkSession,
    ratings: LineSource,
    catalogue: LineSource,
    requests: TableSource,
    output: str,
    settings: AlsSettings = AlsSettings(),
    k: int = DEFAULT_TOP_K,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> JobRun:
    """Train on all rating files and publish the ``model`` and its ``answers`` with movie titles."""
    requests = as_table(spark, requests, "rec_requests")
    with publishing(spark, output) as run:
        ratings_df = read_ratings(
            spark, ratings, run.path("quarantine/ratings"), strict
        )
        titles = read_titles(
            spark, catalogue, run.path("quarantine/catalogue"), strict, encoding
        )
        run.note(**summarize_ratings(ratings_df).first().asDict())
        model = _train_and_save(ratings_df, run, settings, seed)
        run.write("answers", answer_requests(model, requests, titles, k))
    return run


def answer_job(
    spark: SparkSession,
    model: FactorModel,
    movies: TableSource,
    output: str,
    requests: TableSource | None = None,
    for_users: Sequence[int] = (),
    for_movies: Sequence[int] = (),
    k: int = DEFAULT_TOP_K,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> JobRun:
    """Publish a saved model's recommendations for a request table or given IDs as ``answers``."""
    if (requests is None) != bool(for_users or for_movies):
        raise ValueError("Give either requests, or ids of users and movies.")
    if requests is None:
        requests = build_requests(spark, for_users, for_movies)
    requests = as_table(spark, requests, "rec_requests")
    with publishing(spark, output) as run:
        titles = load_titles(spark, movies, run.path("quarantine"), strict, encoding)
        run.write("answers", answer_requests(model, requests, titles, k))
    return run


def als_evaluation_job(
    spark: SparkSession,
    ratings: LineSource,
    output: str,
    grid: ParameterLists = ALS_GRID,
    sweeps: ParameterLists = ALS_SWEEPS,
    seed: int = DEFAULT_SEED,
    parallelism: int = DEFAULT_PARALLELISM,
    strict: bool = False,
) -> JobRun:
    """Split the ratings, run the ``sweeps`` and ``grid`` search, and publish the best ``model``.

    The best model has the lowest validation RMSE and is fitted on the training split only. The
    split and completed trials are checkpointed in ``progress``, so a rerun on the same input
    resumes the search.
    """
    with publishing(spark, output) as run:
        ratings_df = read_ratings(
            spark, ratings, run.path("quarantine"), strict
        ).select(*RATING_COLUMNS)
        ratings_df, trial_log_path = get_or_create_split(
            ratings_df, f"{output}/progress", seed
        )
        run.note(
            **summarize_ratings(ratings_df).first().asDict(),
            **count_split_rows(ratings_df),
        )

        with als_search(ratings_df, trial_log_path, seed) as search:
            run.write("sweeps", search.sweep(ALS_SWEEP_BASE, sweeps))
            best_settings, trials = search.grid(grid, parallelism)
            model = search.model(best_settings).in_single_precision()
            model = model.save(
                run.path("model"), {**best_settings._asdict(), "seed": seed}
            )

        test_rmse = rmse(model, union_splits(ratings_df, "test")).first().rmse
        run.note(**best_settings._asdict(), test_rmse=test_rmse)
        run.write("grid", with_best_trial_metric(trials, "test_rmse", test_rmse))
        run.withheld = None if run.report["n_train"] else _NO_RATINGS_MESSAGE
    return run


def train_recommender_job(
    spark: SparkSession,
    ratings: TableSource,
    output: str,
    settings: AlsSettings = AlsSettings(),
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> JobRun:
    """Train on the full rating log and publish the user and movie factors as ``model``.

    If there are no valid ratings, the current model is left unchanged.
    """
    with publishing(spark, output) as run:
        _train_and_save(
            _load_valid_ratings(spark, run, ratings, strict), run, settings, seed
        )
    return run


def evaluate_recommender_job(
    spark: SparkSession,
    model: FactorModel,
    ratings: LineSource,
    output: str,
    strict: bool = False,
) -> JobRun:
    """Report a saved model's RMSE on rating files and publish per-file metrics as ``files``.

    The row with a null ``file_name`` covers all files.
    """
    parsed_df = parse_lines(spark, ratings, parse_ratings)
    with publishing(spark, output) as run:
        ratings_df = quarantine_rejected(parsed_df, run.path("quarantine"), strict)
        error_totals = aggregate_prediction_errors(model, ratings_df, "file_name")
        totals = summarize_files(
            parsed_df, parsed_df, error_totals, ["n_rows", "n_scored"]
        )
        run.write_per_file(totals.select("file_name", "n_rejected", *rmse_columns()))
    return run


def promote_recommender_job(
    spark: SparkSession,
    ratings: TableSource,
    later: LineSource,
    model: FactorModel,
    output: str,
    settings: AlsSettings = AlsSettings(),
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> JobRun:
    """Train a ``candidate`` and promote it to ``model`` only if it outperforms the saved model.

    Both models are evaluated on the ratings in the ``later`` files that both can score. On a tie,
    the saved model is retained. The ``comparison`` table is published alongside the models.
    """
    with publishing(spark, output) as run:
        test_df = read_ratings(spark, later, run.path("quarantine/later"), strict)
        ratings_df = load_rating_log(
            spark, ratings, run.path("quarantine/ratings"), strict
        )
        candidate = _train_and_save(
            filter_valid_ratings(ratings_df), run, settings, seed, "candidate"
        )
        models = {"saved": model, "candidate": candidate}
        comparison = compare_models(models, test_df)
        results = comparison.collect()
        best_name = results[
            find_best_trial([row.rmse_common for row in results], maximize=False)
        ].model
        flagged_rows = [(*row, row.model == best_name) for row in results]
        schema = f"{comparison.schema.toDDL()}, in_service boolean"
        run.write("comparison", create_local_df(spark, flagged_rows, schema))
        models[best_name].save(run.path("model"), {"origin": best_name})
        run.note(in_service=best_name)
    return run


def publish_recommendations_job(
    spark: SparkSession,
    ratings: TableSource,
    movies: TableSource,
    output: str,
    settings: AlsSettings = AlsSettings(),
    k: int = DEFAULT_TOP_K,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> JobRun:
    """Retrain and publish the ``model`` and per-user top-k ``lists`` with titles as one version."""
    with publishing(spark, output) as run:
        titles = load_titles(
            spark, movies, run.path("quarantine/catalogue"), strict, encoding
        )
        ratings_df = load_rating_log(
            spark, ratings, run.path("quarantine/ratings"), strict
        )
        model = _train_and_save(filter_valid_ratings(ratings_df), run, settings, seed)
        run.write("lists", titled(recommend_movies(model, k), titles))
    return run


def holdout_evaluation_job(
    spark: SparkSession,
    ratings: TableSource,
    output: str,
    settings: AlsSettings = AlsSettings(),
    strict: bool = False,
) -> JobRun:
    """Publish ``predictions`` for both per-user holdout sets and report RMSE and counts per set."""
    with publishing(spark, output) as run:
        ratings_df = load_rating_log(spark, ratings, run.path("quarantine"), strict)
        predictions = predict_holdouts(ratings_df, settings)
        error_totals = (
            run.write("predictions", predictions).groupBy("set_name").agg(*error_sums())
        )
        for set_name, metrics in sorted(
            error_totals.select("set_name", struct(*rmse_columns())).collect()
        ):
            run.note(**{set_name: metrics.asDict()})
    return run


def fold_in_job(
    spark: SparkSession,
    ratings: TableSource,
    model: FactorModel,
    output: str,
    reg: float = DEFAULT_REG,
    strict: bool = False,
) -> JobRun:
    """Fold in unseen users, publishing their factors as ``new_users`` and the updated ``model``."""
    with publishing(spark, output) as run:
        ratings_df = _load_valid_ratings(spark, run, ratings, strict)
        new_users = run.write("new_users", fold_in_users(model, ratings_df, reg))
        existing_users = model.users.select("user_id", "features")
        new_users = new_users.select(
            "user_id", col("features").cast(existing_users.schema["features"].dataType)
        )
        replace(model, users=existing_users.union(new_users)).save(run.path("model"))
    return run


def warm_start_job(
    spark: SparkSession,
    ratings: TableSource,
    movie_factors: TableSource,
    output: str,
    iterations: int = AlsSettings().iterations,
    reg: float = DEFAULT_REG,
    save_every: int = 5,
    strict: bool = False,
) -> JobRun:
    """Warm-start training from saved movie factors and publish the result as a new ``model``.

    Only ratings for those movies are used, and unrated movies keep their factors. The movie factors
    are the entire training state, so they are checkpointed in ``progress`` every ``save_every``
    iterations, and a rerun on the same input resumes from there.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    saved_factors = as_table(spark, movie_factors, "movie_factors").select(
        "movie_id", "features"
    )
    settings = AlsSettings(get_factor_rank(saved_factors), iterations, reg)
    with publishing(spark, output) as run:
        ratings_df = _load_valid_ratings(spark, run, ratings, strict).select(
            *RATING_COLUMNS
        )
        ratings_df = lookup_join(
            ratings_df, saved_factors.select("movie_id"), "movie_id", "left_semi"
        )

        checkpoint_key = f"{fingerprint(ratings_df)}-{fingerprint(saved_factors)}-{reg}"
        checkpoint_store = VersionedOutput(spark, f"{output}/progress/{checkpoint_key}")
        checkpoints = checkpoint_store.complete()
        n_completed = max(
            (iteration for iteration in checkpoints if iteration < iterations),
            default=0,
        )
        initial_factors = (
            spark.read.parquet(checkpoints[n_completed])
            if n_completed
            else saved_factors
        )

        with rating_matrix(ratings_df, settings.rank) as matrix:
            steps = matrix.iterate(settings.rank, reg, start=initial_factors)
            for iteration, step in zip(range(n_completed + 1, iterations + 1), steps):
                if (
                    iteration % save_every == 0
                    and iteration < iterations
                    and iteration not in checkpoints
                ):
                    with checkpoint_store.publish(iteration) as checkpoint_dir:
                        step.model().movies.write.parquet(checkpoint_dir)

            updated_model = step.model()
            unrated_movies = saved_factors.join(
                matrix.movie_ids, "movie_id", "left_anti"
            )
            movies = updated_model.movies.unionByName(
                unrated_movies.withColumn("n_ratings", lit(0))
            )
            replace(updated_model, movies=movies).save(
                run.path("model"), settings._asdict()
            )
        run.note(resumed_after=n_completed, train_rmse=step.train_rmse, loss=step.loss)
        run.withheld = None if step.n_ratings else _NO_RATINGS_MESSAGE
    return run


def _load_valid_ratings(
    spark: SparkSession, run: JobRun, ratings: TableSource, strict: bool
) -> DataFrame:
    return filter_valid_ratings(
        load_rating_log(spark, ratings, run.path("quarantine"), strict)
    )


def _train_and_save(
    ratings: DataFrame,
    run: JobRun,
    settings: AlsSettings,
    seed: int,
    name: str = "model",
) -> FactorModel:
    parameters = {**settings._asdict(), "seed": seed}
    with rating_matrix(ratings, settings.rank) as matrix:
        fit_result = matrix.fit(settings, seed=seed)
        run.note(
            **parameters,
            n_ratings=fit_result.n_ratings,
            train_rmse=fit_result.train_rmse,
        )
        run.withheld = None if fit_result.n_ratings else _NO_RATINGS_MESSAGE
        return fit_result.model().in_single_precision().save(run.path(name), parameters)
