"""Top-k recommendations from a factor model, with ranking quality and diversity reports.

Results are ranked by descending score, then ascending id. Scores are not clipped to the rating
scale.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    row_number,
    sqrt,
    transform,
    when,
)

from reelgrove.functions.fields import is_finite
from reelgrove.functions.vectors import dot
from reelgrove.operators.partitioning import lookup_join
from reelgrove.operators.ratings import RATING_KEY_COLUMNS, join_titles
from reelgrove.operators.recommender.factors import FactorModel
from reelgrove.operators.recommender.ranking import rank_pairs, get_top_candidates
from reelgrove.operators.splits import with_user_position
from reelgrove.sources.scratch import materialize
from reelgrove.sources.tables import create_local_df

DEFAULT_TOP_K = 10

# Supported values of a request's `choice`. Any other value, such as "3" (exit), gets no response.
MOVIES_FOR_USER = "1"
USERS_FOR_MOVIE = "2"

RESPONSE_SCHEMA = (
    "request_id bigint, choice string, rank int, user_id bigint, movie_id bigint, title string, "
    "score double"
)


def recommend_movies(
    model: FactorModel, k: int = DEFAULT_TOP_K, exclude: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` movies for each user, omitting the user-movie pairs in ``exclude``."""
    excluded = None if exclude is None else _to_candidate_pairs(exclude)
    recs = get_top_candidates(
        _select_user_factors(model),
        _select_movie_factors(model),
        model.rank,
        k,
        excluded,
    )
    return recs.toDF("user_id", "rank", "movie_id", "score")


def recommend_users(
    model: FactorModel, k: int = DEFAULT_TOP_K, recall: float = 1.0
) -> DataFrame:
    """Return the top ``k`` users for each movie.

    With ``recall`` below 1 the result is approximate: each task scores only a shortlist of its
    users, and roughly that fraction of the returned rows is in the exact top ``k``.
    """
    movies = _select_movie_factors(model)
    users = _select_user_factors(model)
    recs = get_top_candidates(
        movies, users, model.rank, k, few_targets=True, recall=recall
    )
    return recs.toDF("movie_id", "rank", "user_id", "score")


def find_similar_movies(model: FactorModel, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by cosine similarity, excluding zero vectors."""
    norm = sqrt(dot("features", "features", model.rank))
    nonzero = (
        _select_movie_factors(model)
        .withColumn("length", norm)
        .filter(col("length") > 0)
    )
    unit_vector = transform("features", lambda value: value / col("length"))
    movies = nonzero.select("id", unit_vector.alias("features"))
    candidates = get_top_candidates(movies, movies, model.rank, k + 1).filter(
        "id != candidate_id"
    )
    rank = row_number().over(Window.partitionBy("id").orderBy("rank"))
    neighbours = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return neighbours.toDF("movie_id", "rank", "similar_movie_id", "similarity")


def with_shared_users(neighbours: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``n_shared_users`` (users who rated both movies) to :func:`find_similar_movies` output.

    Each rated movie is joined only to its few neighbours, avoiding an all-pairs self-join per user.
    """
    pair_cols = ["movie_id", "similar_movie_id"]
    neighbours = materialize(neighbours, "neighbours")
    raters = materialize(ratings.select(*RATING_KEY_COLUMNS).distinct(), "raters")
    candidates = lookup_join(
        raters, neighbours.select(pair_cols), "movie_id", row_id=["user_id"]
    )
    neighbour_raters = raters.withColumnRenamed(*pair_cols)
    shared_users = candidates.join(
        neighbour_raters, neighbour_raters.columns, "left_semi"
    )
    counts = shared_users.groupBy(pair_cols).agg(count("*").alias("n_shared_users"))
    with_counts = neighbours.join(counts, pair_cols, "left").fillna(
        0, ["n_shared_users"]
    )
    return with_counts.select(*neighbours.columns, "n_shared_users")


def titled(recs: DataFrame, titles: DataFrame) -> DataFrame:
    """Join movie titles, placing the ``title`` column after ``movie_id``."""
    columns = recs.columns
    columns.insert(columns.index("movie_id") + 1, "title")
    return join_titles(recs, titles, row_id=["user_id"]).select(columns)


def build_requests(
    spark: SparkSession, users: Sequence[int], movies: Sequence[int]
) -> DataFrame:
    """Build one recommendation request per given user and movie, with sequential request ids."""
    requests = [(MOVIES_FOR_USER, user, None) for user in users]
    requests += [(USERS_FOR_MOVIE, None, movie) for movie in movies]
    rows = [(request_id, *request) for request_id, request in enumerate(requests, 1)]
    schema = "request_id bigint, choice string, user_id bigint, movie_id bigint"
    return create_local_df(spark, rows, schema)


def answer_requests(
    model: FactorModel,
    requests: DataFrame,
    titles: DataFrame,
    k: int = DEFAULT_TOP_K,
    movie_recs: DataFrame | None = None,
) -> DataFrame:
    """Return recommendations with titles for each distinct request whose target has factors.

    Recommendations are computed once per target, regardless of the number of requests. Ranking
    users requires a full scan of the user factors, so callers processing many batches can pass
    precomputed :func:`recommend_users` output as ``movie_recs``, covering all requested movies.
    """
    choice_col = col("choice")
    valid_requests = requests.select(
        "request_id", "choice", _request_target_id().alias("target")
    ).dropna()

    def filter_requested(df: DataFrame, key: str, choice: str) -> DataFrame:
        targets = (
            valid_requests.filter(choice_col == choice)
            .select(col("target").alias(key))
            .distinct()
        )
        return df.join(targets, key, "left_semi")

    def add_join_keys(recs: DataFrame, key: str, choice: str) -> DataFrame:
        return recs.withColumns({"choice": lit(choice), "target": col(key)})

    user_args = ("user_id", MOVIES_FOR_USER)
    movie_args = ("movie_id", USERS_FOR_MOVIE)
    user_recs = recommend_movies(
        replace(model, users=filter_requested(model.users, *user_args)), k
    )
    if movie_recs is None:
        movie_recs = recommend_users(
            replace(model, movies=filter_requested(model.movies, *movie_args)), k
        )
    else:
        movie_recs = filter_requested(movie_recs, *movie_args)
    recs = add_join_keys(user_recs, *user_args).unionByName(
        add_join_keys(movie_recs, *movie_args)
    )
    recs = materialize(recs, "lists")

    responses = lookup_join(
        valid_requests.distinct(), recs, ["choice", "target"], row_id=["request_id"]
    )
    responses = join_titles(responses, titles, row_id=["request_id"])
    return responses.select(
        "request_id", "choice", "rank", *RATING_KEY_COLUMNS, "title", "score"
    )


def find_unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests that have no response, with a ``reason`` column giving the cause."""
    reason = (
        when(_request_target_id().isNotNull(), "unknown_target")
        .when(col("choice").isin(MOVIES_FOR_USER, USERS_FOR_MOVIE), "no_target")
        .otherwise("no_list_asked")
    )
    return requests.join(responses, "request_id", "left_anti").withColumn(
        "reason", reason
    )


def compute_exposure(
    model: FactorModel, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count top-``k`` appearances, top-1 appearances and ratings for each movie in the model."""
    counts = count("*").alias("n_lists"), count_if(col("rank") == 1).alias("n_first")
    rec_counts = recommend_movies(model, k).groupBy("movie_id").agg(*counts)
    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    movies = model.movies.select("movie_id")
    return (
        movies.join(rec_counts, "movie_id", "left")
        .join(rating_counts, "movie_id", "left")
        .fillna(0)
    )


def evaluate_ranking(
    model: FactorModel,
    ratings: DataFrame,
    n_held_out: int = 10,
    relevance_threshold: float = 4.0,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute recall@k and the best relevant rank over each user's first ``n_held_out`` rows.

    Movies in a user's later rows are excluded from the candidates. A candidate is relevant if it
    has a held-out rating of at least ``relevance_threshold``, and a hit if it also ranks in the top
    ``k``. Users with no relevant movies are omitted.
    """
    is_seen = col("user_position") > n_held_out
    is_liked = is_finite(col("rating")) & (col("rating") >= relevance_threshold)
    numbered = with_user_position(
        ratings.select("line_id", *RATING_KEY_COLUMNS, "rating")
    ).dropna(subset=RATING_KEY_COLUMNS)
    pairs = numbered.groupBy(*RATING_KEY_COLUMNS).agg(
        F.max(is_seen).alias("seen"), F.max(is_liked).alias("liked")
    )
    pairs = materialize(pairs, "pairs")

    relevant = _to_candidate_pairs(pairs.filter("liked AND NOT seen"))
    seen = _to_candidate_pairs(pairs.filter("seen"))
    ranked = rank_pairs(
        relevant,
        _select_user_factors(model),
        _select_movie_factors(model),
        model.rank,
        excluded=seen,
    )
    hits = count_if(col("rank") <= k)
    return ranked.groupBy(col("id").alias("user_id")).agg(
        count("*").alias("n_relevant"),
        hits.alias("n_hits"),
        (hits / count("*")).alias("recall"),
        F.min("rank").alias("best_rank"),
    )


def _request_target_id() -> Column:
    """Return the request's ``user_id`` or ``movie_id``, depending on its ``choice``."""
    user_target = when(col("choice") == MOVIES_FOR_USER, col("user_id"))
    return user_target.when(col("choice") == USERS_FOR_MOVIE, col("movie_id"))


def _select_user_factors(model: FactorModel) -> DataFrame:
    return model.users.select(col("user_id").alias("id"), "features")


def _select_movie_factors(model: FactorModel) -> DataFrame:
    return model.movies.select(col("movie_id").alias("id"), "features")


def _to_candidate_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.withColumnsRenamed({"user_id": "id", "movie_id": "candidate_id"})
