"""Cleaning, summarizing and sorting the rating log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from reelgrove.functions.dates import utc_month
from reelgrove.functions.fields import is_finite
from reelgrove.operators.ordering import sort_for_write
from reelgrove.operators.partitioning import lookup_join, materialize_if_large
from reelgrove.operators.splits import (
    EXPORT_SORT_COLUMNS,
    FOLDS,
    SPLIT_WEIGHTS,
    fold_column,
)

RATING_KEY_COLUMNS = ("user_id", "movie_id")
HLL_LG_CONFIG_K = 14


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite rating, including duplicates and out-of-range values."""
    has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return ratings.filter(has_ids & is_finite(col("rating")))


def summarize_ratings(ratings: DataFrame, *by: str) -> DataFrame:
    """Return exact counts of ratings, distinct users and distinct movies, overall or per group."""
    return ratings.groupBy(*by).agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
    )


def summarize_splits(ratings: DataFrame) -> DataFrame:
    """Apply :func:`summarize_ratings` to each of the three splits, with zeros for empty splits."""
    split_names = explode(lit(list(SPLIT_WEIGHTS))).alias("split")
    split_counts = summarize_ratings(ratings, "split").withColumnRenamed(
        "n_ratings", "n_rows"
    )
    return (
        ratings.sparkSession.range(1)
        .select(split_names)
        .join(split_counts, "split", "left")
        .fillna(0)
    )


def build_monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and HyperLogLog sketches of user and movie ids per UTC month.

    Ratings whose month cannot be determined are grouped under ``unknown``.
    """
    period = coalesce(utc_month(col("ts")), lit("unknown")).alias("period")
    return ratings.groupBy(period).agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
        hll_sketch_agg("movie_id", HLL_LG_CONFIG_K).alias("movies"),
    )


def merge_sketches(sketches: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Merge rows from :func:`build_monthly_sketches`. An id in multiple sketches counts once."""
    return sketches.groupBy(*by).agg(
        coalesce(F.sum("n_ratings"), lit(0)).alias("n_ratings"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("movies").alias("movies"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per period and for ``all``, typically within 1%."""
    overall_df = merge_sketches(sketches, by=()).withColumn("period", lit("all"))
    return sketches.unionByName(overall_df).select(
        "period",
        "n_ratings",
        hll_sketch_estimate("users").alias("n_users"),
        hll_sketch_estimate("movies").alias("n_movies"),
    )


def get_latest_titles(movies: DataFrame) -> DataFrame:
    """Return the latest ``title`` per ``movie_id`` by input order, even if that title is null."""
    valid_movies = movies.filter(col("movie_id").isNotNull())
    return valid_movies.groupBy("movie_id").agg(
        max_by("title", "line_id").alias("title")
    )


def join_titles(
    rows: DataFrame, titles: DataFrame, row_id: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Left join ``title`` from :func:`get_latest_titles`. Unmatched movies get a null title."""
    return lookup_join(rows, titles, "movie_id", "left", row_id)


def filter_active_users(ratings: DataFrame, min_movies: int = 20) -> DataFrame:
    """Keep all rows for users who rated at least ``min_movies`` distinct movies.

    Each user's distinct movie count is added as ``n_movies``.
    """
    movie_counts = ratings.groupBy("user_id").agg(
        count_distinct("movie_id").alias("n_movies")
    )
    active_users = materialize_if_large(
        movie_counts.filter(col("n_movies") >= min_movies)
    )
    return lookup_join(ratings, active_users, "user_id").select(
        *ratings.columns, "n_movies"
    )


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` (nulls sort lowest).

    Partial aggregation means each task shuffles one row per key, regardless of the duplicate count.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(rows.columns)


def first_per_user(ratings: DataFrame, n: int) -> DataFrame:
    """Return each user's first ``n`` rows in input order, numbered by ``user_position``.

    Spark applies a small limit in each task before the shuffle, so heavy users do not cause skew.
    """
    position = row_number().over(Window.partitionBy("user_id").orderBy("line_id"))
    valid_df = ratings.filter(col("user_id").isNotNull())
    return valid_df.withColumn("user_position", position).filter(
        col("user_position") <= n
    )


def sort_ratings(
    ratings: DataFrame, n_rows: int | None = None, is_range_partitioned: bool = False
) -> DataFrame:
    """Sort numerically by user, then movie, with nulls first. Ties keep their input order.

    Including ``line_id`` in the sort key lets a skewed user or user-movie pair span partitions.
    Set ``is_range_partitioned`` to skip the shuffle if the input is already range partitioned.
    """
    if is_range_partitioned:
        return ratings.sortWithinPartitions(*EXPORT_SORT_COLUMNS)
    return sort_for_write(ratings, EXPORT_SORT_COLUMNS, n_rows or ratings.count())


def count_cold_starts_by_fold(ratings: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Count cold starts and train/test leakage in the valid test ratings of each contiguous fold.

    A user or movie is a cold start exactly when all its ratings fall in one fold, and a user-movie
    pair leaks when its ratings span folds. One aggregation each by pair, user and movie therefore
    covers all folds.
    """
    rows = filter_valid_ratings(ratings).withColumn("fold", fold_column(ratings, folds))
    fold_ids = range(1, folds + 1)
    in_one_fold = F.min("fold") == F.max("fold")
    fold_counts = (count_if(col("fold") == fold).alias(f"n{fold}") for fold in fold_ids)
    pair_stats = rows.groupBy(*RATING_KEY_COLUMNS).agg(
        count("*").alias("n"), (~in_one_fold).alias("leaks"), *fold_counts
    )

    flagged_df = pair_stats = materialize_if_large(pair_stats)
    for key, flag_col in (("user_id", "cold_user"), ("movie_id", "cold_movie")):
        cold_start_df = materialize_if_large(
            rows.groupBy(key).agg(in_one_fold.alias(flag_col)).filter(flag_col)
        )
        flagged_df = lookup_join(
            flagged_df,
            cold_start_df,
            key,
            "left",
            row_id=RATING_KEY_COLUMNS,
            keys_like=pair_stats,
        )

    def build_fold_metrics(fold: int):
        test_count = col(f"n{fold}")
        metric_exprs = {
            "n_train": col("n") - test_count,
            "n_test": test_count,
            "n_cold_user": when(col("cold_user"), test_count),
            "n_cold_movie": when(col("cold_movie"), test_count),
            "n_scorable": when(
                coalesce("cold_user", "cold_movie").isNull(), test_count
            ),
            "n_leaked": when(col("leaks"), test_count),
        }
        sums = (
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in metric_exprs.items()
        )
        return struct(lit(fold).alias("fold"), *sums)

    return flagged_df.agg(
        array(*map(build_fold_metrics, fold_ids)).alias("folds")
    ).select(inline("folds"))
