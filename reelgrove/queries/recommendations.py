"""Predictions, top-k recommendations and evaluation reports from the saved recommender."""

from pyspark.sql import DataFrame, SparkSession

from reelgrove.operators.partitioning import lookup_join
from reelgrove.operators.ratings import RATING_KEY_COLUMNS, join_titles
from reelgrove.operators.recommender import factors, lists
from reelgrove.plans import recommender as jobs
from reelgrove.queries.shared import (
    NUMBERED_RATINGS_SQL,
    PARSED_RATINGS_SQL,
    PREDICTED_RATINGS_SQL,
    TITLES_SQL,
    VALID_RATINGS_SQL,
    load_catalogue_titles,
    new_output_path,
    load_saved_recommender,
    score_sql,
    load_valid_ratings,
)
from reelgrove.sources.scratch import materialize
from reelgrove.sources.tables import read_table

# The SQL versions rank by brute force, which makes them an independent check on small tables.
_SCORES_SQL = f"""scores AS (
    SELECT user_id, movie_id, {score_sql("u", "m")} AS score FROM user_factors u, movie_factors m
)"""
_RANK_FOR_USER = (
    "(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT"
)
_RANK_FOR_MOVIE = (
    "(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id))::INT"
)
_TOP_K_SQL = f"""{_SCORES_SQL},
user_lists AS (SELECT *, {_RANK_FOR_USER} AS rank FROM scores QUALIFY rank <= 10),
movie_lists AS (SELECT *, {_RANK_FOR_MOVIE} AS rank FROM scores QUALIFY rank <= 10)"""

PREDICTIONS_SQL = f"""
SELECT line_id, user_id, movie_id, rating, {score_sql("u", "m")} AS prediction
FROM ratings JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for each logged user-movie pair the model can score."""
    rating_log = read_table(spark, data_dir, "ratings").drop("ts")
    return factors.predict(load_saved_recommender(spark, data_dir), rating_log)


RMSE_SQL = f"""
WITH {PREDICTED_RATINGS_SQL}
SELECT count(*) AS n_rows, count(prediction) AS n_scored,
       sqrt(sum(squared) / n_rows) AS rmse, sqrt(avg(squared)) AS rmse_scored
FROM predicted
"""


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE over all valid ratings and over the subset it can score."""
    return factors.rmse(
        load_saved_recommender(spark, data_dir), load_valid_ratings(spark, data_dir)
    )


RMSE_BY_FILE_SQL = f"""
WITH {PARSED_RATINGS_SQL}, judged AS (
    SELECT file_name, reason, ({score_sql("u", "m")} - rating) ** 2 AS squared
    FROM parsed LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)
SELECT file_name, count(reason) AS n_rejected, count(*) - n_rejected AS n_rows,
       count(squared) AS n_scored, sqrt(sum(squared) / n_rows) AS rmse,
       sqrt(avg(squared)) AS rmse_scored
FROM judged GROUP BY ROLLUP (file_name)
"""


def evaluate_saved_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE and coverage per raw rating file and overall."""
    model = load_saved_recommender(spark, data_dir)
    lines = read_table(spark, data_dir, "rating_lines")
    return jobs.evaluate_recommender_job(
        spark, model, lines, new_output_path(spark)
    ).tables["files"]


RMSE_BY_MOVIE_SQL = f"""
WITH {PREDICTED_RATINGS_SQL}, {TITLES_SQL}
SELECT movie_id, title, count(*) AS n_rows, count(prediction) AS n_scored,
       sqrt(avg(squared)) AS rmse_scored,
       avg(rating) FILTER (prediction IS NOT NULL) AS mean_rating,
       avg(prediction) AS mean_prediction
FROM predicted LEFT JOIN titles USING (movie_id)
GROUP BY movie_id, title
"""


def rmse_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE and coverage per movie, with titles."""
    metrics = factors.rmse_by_movie(
        load_saved_recommender(spark, data_dir), load_valid_ratings(spark, data_dir)
    )
    with_titles = join_titles(
        metrics, load_catalogue_titles(spark, data_dir), row_id=["movie_id"]
    )
    return with_titles.select("movie_id", "title", *metrics.columns[1:])


TOP_MOVIES_SQL = f"""
WITH {_TOP_K_SQL}, {TITLES_SQL}
SELECT user_id, rank, movie_id, title, score FROM user_lists LEFT JOIN titles USING (movie_id)
"""


def top_movies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies, with titles, for each user in the model."""
    recommendations = lists.recommend_movies(load_saved_recommender(spark, data_dir))
    return lists.titled(recommendations, load_catalogue_titles(spark, data_dir))


TOP_USERS_SQL = f"""
WITH {_TOP_K_SQL}, {TITLES_SQL}
SELECT movie_id, title, rank, user_id, score FROM movie_lists LEFT JOIN titles USING (movie_id)
"""


def top_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users per movie by predicted rating, across all users in the model."""
    recommendations = lists.recommend_users(load_saved_recommender(spark, data_dir))
    return lists.titled(recommendations, load_catalogue_titles(spark, data_dir))


def approx_top_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 10 users per movie from candidate sets targeting over 95% recall."""
    return lists.recommend_users(load_saved_recommender(spark, data_dir), recall=0.95)


RESPONSES_SQL = f"""
WITH {_TOP_K_SQL}, {TITLES_SQL}, asked AS (SELECT DISTINCT * FROM rec_requests)
SELECT request_id, choice, rank, user_id, movie_id, title, score
FROM (
    SELECT request_id, choice, l.* FROM asked JOIN user_lists l USING (user_id) WHERE choice = '1'
    UNION ALL
    SELECT request_id, choice, l.* FROM asked JOIN movie_lists l USING (movie_id) WHERE choice = '2'
) LEFT JOIN titles USING (movie_id)
"""


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a user's top 10 movies or a movie's top 10 users for each deduplicated request."""
    requests = read_table(spark, data_dir, "rec_requests")
    model = load_saved_recommender(spark, data_dir)
    titles = load_catalogue_titles(spark, data_dir)
    return lists.answer_requests(model, requests, titles)


TOP_UNRATED_MOVIES_SQL = f"""
WITH {_SCORES_SQL}
SELECT user_id, {_RANK_FOR_USER} AS rank, movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
"""


def top_unrated_movies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per user, excluding any user-movie pair in the rating log."""
    rating_log = read_table(spark, data_dir, "ratings")
    return lists.recommend_movies(
        load_saved_recommender(spark, data_dir), exclude=rating_log
    )


RANKING_QUALITY_SQL = f"""
WITH {_SCORES_SQL}, {NUMBERED_RATINGS_SQL},
base AS (SELECT * FROM numbered WHERE user_position > 10),
liked AS (SELECT * FROM numbered WHERE user_position <= 10 AND isfinite(rating) AND rating >= 4),
ranked AS (SELECT *, {_RANK_FOR_USER} AS rank FROM scores ANTI JOIN base USING (user_id, movie_id))
SELECT user_id, count(*) AS n_relevant, count(*) FILTER (rank <= 10) AS n_hits,
       n_hits / n_relevant AS recall, min(rank)::BIGINT AS best_rank
FROM ranked SEMI JOIN liked USING (user_id, movie_id)
GROUP BY user_id
"""


def holdout_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@10 and best rank for the relevant movies in each user's first 10 ratings."""
    rating_log = read_table(spark, data_dir, "ratings")
    return lists.evaluate_ranking(load_saved_recommender(spark, data_dir), rating_log)


RATED_RECOMMENDATIONS_SQL = f"""
WITH {_TOP_K_SQL}, {VALID_RATINGS_SQL}
SELECT line_id, user_id, movie_id, rank, score AS prediction, rating
FROM usable JOIN user_lists USING (user_id, movie_id)
"""


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the predicted ratings for each user's top 10 movies to their actual ratings."""
    recommendations = materialize(
        lists.recommend_movies(load_saved_recommender(spark, data_dir)), "lists"
    )
    joined = factors.join_predictions(
        recommendations, load_valid_ratings(spark, data_dir)
    )
    return joined.selectExpr(
        "line_id", *RATING_KEY_COLUMNS, "rank", "score AS prediction", "rating"
    )


EXPOSURE_SQL = f"""
WITH {_TOP_K_SQL}, {VALID_RATINGS_SQL}
SELECT movie_id,
       (SELECT count(*) FROM user_lists l WHERE l.movie_id = m.movie_id) AS n_lists,
       (SELECT count(*) FROM user_lists l WHERE l.movie_id = m.movie_id AND rank = 1) AS n_first,
       (SELECT count(*) FROM usable r WHERE r.movie_id = m.movie_id) AS n_ratings
FROM movie_factors m
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's top-10 appearances, rank-1 appearances and ratings."""
    return lists.compute_exposure(
        load_saved_recommender(spark, data_dir), load_valid_ratings(spark, data_dir)
    )


SIMILAR_MOVIES_SQL = f"""
WITH {VALID_RATINGS_SQL}, {TITLES_SQL},
measured AS (SELECT *, sqrt({score_sql("m", "m")}) AS length FROM movie_factors m WHERE length > 0),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
           {score_sql("a", "b")} / (a.length * b.length) AS similarity
    FROM measured a JOIN measured b ON a.movie_id <> b.movie_id
),
nearest AS (
    SELECT *, (row_number() OVER best_first)::INT AS rank FROM cosines
    WINDOW best_first AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)
    QUALIFY rank <= 10
),
raters AS (SELECT movie_id, list(DISTINCT user_id) AS users FROM usable GROUP BY movie_id)
SELECT nearest.movie_id, rank, similar_movie_id, title AS similar_title, similarity,
       coalesce(len(list_intersect(own.users, other.users)), 0) AS n_shared_users
FROM nearest LEFT JOIN raters own USING (movie_id)
LEFT JOIN raters other ON other.movie_id = similar_movie_id
LEFT JOIN titles ON titles.movie_id = similar_movie_id
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbours, with titles and counts of users who rated both."""
    neighbours = lists.find_similar_movies(load_saved_recommender(spark, data_dir))
    with_counts = lists.with_shared_users(
        neighbours, load_valid_ratings(spark, data_dir)
    )
    titles = load_catalogue_titles(spark, data_dir).toDF(
        "similar_movie_id", "similar_title"
    )
    with_titles = lookup_join(
        with_counts, titles, "similar_movie_id", "left", ["movie_id"]
    )
    return with_titles.select(
        "movie_id", "rank", *titles.columns, "similarity", "n_shared_users"
    )
