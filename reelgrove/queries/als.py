"""Queries that train, tune and refresh the ALS recommender."""

from pyspark.sql import DataFrame, SparkSession

from reelgrove.operators.partitioning import lookup_join
from reelgrove.operators.recommender.als import trace_convergence
from reelgrove.operators.recommender.factors import FactorModel, get_factor_rank
from reelgrove.operators.recommender.matrix import AlsSettings
from reelgrove.operators.recommender.tuning import (
    ALS_SWEEP_BASE,
    ALS_SWEEPS,
    als_search,
    cross_validate_als,
)
from reelgrove.operators.splits import random_split
from reelgrove.plans import recommender as jobs
from reelgrove.queries.shared import (
    new_output_path,
    load_saved_recommender,
    load_valid_ratings,
)
from reelgrove.sources.tables import create_local_df, read_table


def recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on raw rating files and return the top 10 recommendations per request, with titles."""
    run = jobs.recommendation_job(
        spark,
        ratings=read_table(spark, data_dir, "rating_lines"),
        catalogue=read_table(spark, data_dir, "movie_lines"),
        requests=read_table(spark, data_dir, "rec_requests"),
        output=new_output_path(spark),
    )
    return run.tables["answers"]


def als_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 125 grid search trials on raw rating files, with the best model's test RMSE."""
    lines = read_table(spark, data_dir, "rating_lines")
    run = jobs.als_evaluation_job(spark, lines, new_output_path(spark))
    trials = run.with_figures(
        "grid", n_train="bigint", n_validation="bigint", n_test="bigint"
    )
    return trials.drop("train_ms", "timing")


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings, save and reload the model, and return its user and movie factors."""
    ratings_df = read_table(spark, data_dir, "ratings")
    run = jobs.train_recommender_job(spark, ratings_df, new_output_path(spark))
    return FactorModel.load(spark, run.path("model")).as_table()


def retrain_and_publish_recommendations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Retrain the model and return each user's published top 10 movies, with titles."""
    ratings_df = read_table(spark, data_dir, "ratings")
    movies_df = read_table(spark, data_dir, "movies")
    run = jobs.publish_recommendations_job(
        spark, ratings_df, movies_df, new_output_path(spark)
    )
    return run.tables["lists"]


def promote_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with a new candidate on later ratings and flag the better one."""
    ratings_df = read_table(spark, data_dir, "ratings")
    test_lines = read_table(spark, data_dir, "rating_lines")
    saved_model = load_saved_recommender(spark, data_dir)
    output = new_output_path(spark)
    return jobs.promote_recommender_job(
        spark, ratings_df, test_lines, saved_model, output
    ).tables["comparison"]


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both per-user holdout sets, each with a model fitted on its own training split."""
    ratings_df = read_table(spark, data_dir, "ratings")
    return jobs.holdout_evaluation_job(
        spark, ratings_df, new_output_path(spark)
    ).tables["predictions"]


def als_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training time and validation RMSE for the default settings on a random split."""
    settings = AlsSettings()
    with als_search(random_split(load_valid_ratings(spark, data_dir))) as search:
        result = search.trial(settings)
    row = (*settings, result.metric, result.train_ms)
    return create_local_df(
        spark, [row], f"{search.settings_schema}, rmse double, train_ms bigint"
    )


def als_parameter_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep rank, iterations and regularization one at a time.

    Returns the validation RMSE and training time of each trial.
    """
    ratings_df = random_split(load_valid_ratings(spark, data_dir))
    with als_search(ratings_df) as search:
        return search.sweep(ALS_SWEEP_BASE, ALS_SWEEPS).drop("timing")


def als_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of ALS and a mean-rating baseline on each of five contiguous folds."""
    return cross_validate_als(read_table(spark, data_dir, "ratings"))


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for users missing from the saved model, without retraining it."""
    ratings_df = read_table(spark, data_dir, "ratings")
    model = load_saved_recommender(spark, data_dir)
    return jobs.fold_in_job(spark, ratings_df, model, new_output_path(spark)).tables[
        "new_users"
    ]


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved model for 15 more iterations on current ratings and return its factors."""
    ratings_df = read_table(spark, data_dir, "ratings")
    saved_factors = read_table(spark, data_dir, "movie_factors")
    run = jobs.warm_start_job(spark, ratings_df, saved_factors, new_output_path(spark))
    return FactorModel.load(spark, run.path("model")).as_table()


def als_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error and loss for up to 25 warm-start iterations, until the loss converges."""
    saved_factors = read_table(spark, data_dir, "movie_factors")
    known_movie_ids = saved_factors.select("movie_id")
    ratings_df = lookup_join(
        load_valid_ratings(spark, data_dir), known_movie_ids, "movie_id", "left_semi"
    )
    return trace_convergence(
        ratings_df,
        saved_factors,
        AlsSettings(rank=get_factor_rank(saved_factors), iterations=25),
    )
