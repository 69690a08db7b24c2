"""Streaming jobs run as backfills: each replays a stored table and returns the persisted output.

A stream whose final output matches a batch query reuses that query's SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from reelgrove.functions.metrics import rmse_columns
from reelgrove.queries.shared import (
    NUMBERED_RATINGS_SQL,
    PARSED_RATINGS_SQL,
    PREDICTED_RATINGS_SQL,
    VALID_RATINGS_SQL,
    new_output_path,
    load_saved_classifier,
    load_saved_recommender,
)
from reelgrove.sources.tables import read_table
from reelgrove.streaming import pages, ratings, recommender, words
from reelgrove.streaming.feeds import replay_as_stream, replay_in_ranges


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all text lines and return the final word counts."""
    lines = _replay_table(spark, data_dir, "text_lines")
    return words.count_words(lines, new_output_path(spark)).finish()["counts"]


INGESTED_FILES_SQL = f"""
WITH {PARSED_RATINGS_SQL}
SELECT file_name, count(*) - count(reason) AS n_loaded, count(reason) AS n_rejected,
       sum(rating) FILTER (reason IS NULL) AS rating_sum,
       min(ts) FILTER (reason IS NULL) AS min_ts, max(ts) FILTER (reason IS NULL) AS max_ts
FROM parsed GROUP BY file_name
"""


def stream_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating lines as a stream and summarize the loaded and rejected rows per file."""
    lines = _replay_table(spark, data_dir, "rating_lines")
    return ratings.build_ingest_report(
        **ratings.ingest_ratings(lines, new_output_path(spark)).finish()
    )


CURRENT_RATINGS_SQL = f"""
WITH {VALID_RATINGS_SQL}
SELECT user_id, movie_id, rating, ts, line_id FROM usable
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, line_id DESC
)
"""


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest rating per user and movie, handling late and duplicate rows."""
    rating_log = _replay_table(spark, data_dir, "ratings")
    return ratings.track_current_ratings(rating_log, new_output_path(spark)).finish()[
        "current"
    ]


FIRST_TEN_PER_USER_SQL = f"""
WITH {NUMBERED_RATINGS_SQL}
SELECT user_id, user_position::INT AS user_position, line_id, movie_id, rating
FROM numbered WHERE user_position <= 10
"""


def stream_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a holdout set of each user's first 10 ratings."""
    rating_log = _replay_table(spark, data_dir, "ratings")
    return ratings.track_user_holdout(rating_log, new_output_path(spark)).finish()[
        "holdout"
    ]


DAILY_RMSE_SQL = f"""
WITH {PREDICTED_RATINGS_SQL}
SELECT CASE WHEN ts BETWEEN 0 AND 253402300799 THEN DATE '1970-01-01' + (ts // 86400)::INT END
       AS day,
       count(*) AS n_rows, count(prediction) AS n_scored,
       sqrt(sum(squared) / n_rows) AS rmse, sqrt(avg(squared)) AS rmse_scored
FROM predicted GROUP BY day
"""


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved recommender's RMSE and coverage by event date, including late rows."""
    rating_log = _replay_table(spark, data_dir, "ratings")
    model = load_saved_recommender(spark, data_dir)
    daily_errors = recommender.track_daily_errors(
        rating_log, model, new_output_path(spark)
    ).finish()["days"]
    return daily_errors.select("day", *rmse_columns())


def stream_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update user factors as ratings arrive, holding the saved movie factors fixed."""
    rating_log = _replay_table(spark, data_dir, "ratings")
    movie_factors = read_table(spark, data_dir, "movie_factors")
    return recommender.track_user_factors(
        rating_log, movie_factors, new_output_path(spark)
    ).finish()["users"]


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each incoming request once using the saved recommender."""
    requests = _replay_table(spark, data_dir, "rec_requests")
    model = load_saved_recommender(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    stream = recommender.serve_requests(requests, model, movies, new_output_path(spark))
    return stream.finish()["answers"].drop("model_version")


def stream_score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming pages using the latest saved tree."""
    unlabeled = _replay_table(spark, data_dir, "unlabeled_pages")
    model = load_saved_classifier(spark, data_dir)
    return pages.classify_pages(unlabeled, model, new_output_path(spark)).finish()[
        "pages"
    ]


def stream_retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the recommender as ratings arrive and return responses with their ``model_version``.

    Ratings and requests are replayed in three batches. After each batch, the training stream and
    then the serving stream resume from their checkpoints, so the result is deterministic.
    """
    training_path = new_output_path(spark)
    serving_path = new_output_path(spark)
    movies = read_table(spark, data_dir, "movies")
    batches = zip(
        replay_in_ranges(
            read_table(spark, data_dir, "ratings"), new_output_path(spark), "line_id"
        ),
        replay_in_ranges(
            read_table(spark, data_dir, "rec_requests"),
            new_output_path(spark),
            "request_id",
        ),
    )
    for rating_log, requests in batches:
        recommender.retrain(rating_log, training_path).finish()
        if recommender.model_versions(spark, training_path).complete():
            recommender.serve_from_newest(
                requests, training_path, movies, serving_path
            ).finish()
    return recommender.responses_table(spark, serving_path).read()


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_as_stream(read_table(spark, data_dir, table), new_output_path(spark))
