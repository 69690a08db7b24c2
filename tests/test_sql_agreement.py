"""Tests that each query with reference SQL exactly matches DuckDB's result on the same tables."""

import pytest

from reelgrove.queries import ingest, pages, recommendations, streams, words
from reelgrove.session import session_settings
from tests.comparing import assert_tables_equal, run_sql
from tests.helpers import get_physical_plan

REFERENCE_SQL = {
    words.tokenize_lines: words.TOKENS_SQL,
    words.word_count_job: words.WORD_COUNTS_SQL,
    words.merge_word_counts: words.MERGED_WORD_COUNTS_SQL,
    ingest.load_ratings: ingest.LOADED_RATINGS_SQL,
    ingest.rejected_rating_lines: ingest.REJECTED_RATINGS_SQL,
    ingest.load_movie_catalogue: ingest.LOADED_TITLES_SQL,
    ingest.load_labeled_pages: ingest.LOADED_LABELED_PAGES_SQL,
    ingest.load_unlabeled_pages: ingest.LOADED_UNLABELED_PAGES_SQL,
    ingest.validate_page_files: ingest.PAGE_FILE_ERRORS_SQL,
    ingest.upsert_current_ratings: ingest.MERGED_CURRENT_RATINGS_SQL,
    recommendations.predict_ratings: recommendations.PREDICTIONS_SQL,
    recommendations.saved_model_rmse: recommendations.RMSE_SQL,
    recommendations.rmse_by_movie: recommendations.RMSE_BY_MOVIE_SQL,
    recommendations.top_movies_per_user: recommendations.TOP_MOVIES_SQL,
    recommendations.top_users_per_movie: recommendations.TOP_USERS_SQL,
    recommendations.answer_requests: recommendations.RESPONSES_SQL,
    recommendations.top_unrated_movies_per_user: recommendations.TOP_UNRATED_MOVIES_SQL,
    recommendations.holdout_ranking_quality: recommendations.RANKING_QUALITY_SQL,
    recommendations.join_predictions: recommendations.RATED_RECOMMENDATIONS_SQL,
    recommendations.recommendation_exposure: recommendations.EXPOSURE_SQL,
    recommendations.evaluate_saved_recommender_job: recommendations.RMSE_BY_FILE_SQL,
    recommendations.similar_movies: recommendations.SIMILAR_MOVIES_SQL,
    pages.evaluate_saved_classifier_job: pages.AUC_BY_FILE_SQL,
    pages.tree_feature_importance: pages.FEATURE_IMPORTANCE_SQL,
    pages.category_dictionary: pages.CATEGORY_DICTIONARY_SQL,
    pages.page_feature_vectors: pages.TRAINING_VECTORS_SQL,
    pages.scoring_feature_vectors: pages.SCORING_VECTORS_SQL,
    pages.page_feature_profile: pages.MEASURE_PROFILE_SQL,
    pages.score_pages: pages.CLASSIFIED_PAGES_SQL,
    pages.preview_first_pages: pages.PREDICTION_PREVIEW_SQL,
    pages.compare_saved_trees: pages.TREE_COMPARISON_SQL,
    pages.auc_by_category: pages.AUC_BY_CATEGORY_SQL,
    pages.tree_roc_curve: pages.ROC_CURVE_SQL,
    streams.stream_word_count: words.WORD_COUNTS_SQL,
    streams.stream_rating_ingest: streams.INGESTED_FILES_SQL,
    streams.stream_current_ratings: streams.CURRENT_RATINGS_SQL,
    streams.stream_user_holdout: streams.FIRST_TEN_PER_USER_SQL,
    streams.stream_daily_rmse: streams.DAILY_RMSE_SQL,
    streams.stream_answer_requests: recommendations.RESPONSES_SQL,
    streams.stream_score_pages: pages.CLASSIFIED_PAGES_SQL,
}

QUERIES_WITH_SIZE_CHECKS = [
    ingest.validate_page_files,
    recommendations.predict_ratings,
    recommendations.rmse_by_movie,
    recommendations.join_predictions,
    recommendations.answer_requests,
    recommendations.top_unrated_movies_per_user,
    recommendations.holdout_ranking_quality,
    pages.scoring_feature_vectors,
    pages.score_pages,
]


def name_of(query) -> str:
    return query.__name__


def assert_matches_sql(spark, query, data_dir: str) -> None:
    result = query(spark, data_dir)
    plan = get_physical_plan(result)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
    assert_tables_equal(result.toArrow(), run_sql(data_dir, REFERENCE_SQL[query]))


@pytest.mark.parametrize("tables", ["supplied_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(spark, request, query, tables):
    assert_matches_sql(spark, query, request.getfixturevalue(tables))


@pytest.mark.parametrize("query", QUERIES_WITH_SIZE_CHECKS, ids=name_of)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, nothing_fits, odd_dir, query
):
    assert_matches_sql(spark, query, odd_dir)


def test_daily_rmse_is_independent_of_session_time_zone(spark, odd_dir):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert_matches_sql(spark, streams.stream_daily_rmse, odd_dir)
