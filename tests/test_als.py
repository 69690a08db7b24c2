"""Test ALS against a row-by-row reference implementation and check its held-out accuracy."""

import math
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size

from reelgrove.operators.partitioning import BROADCAST_LIMIT_SETTING
from reelgrove.operators.recommender import blocked_matrix, routed_matrix
from reelgrove.operators.recommender.als import rating_layouts, rating_matrix, train_als
from reelgrove.operators.recommender.factors import FactorModel, predict, rmse
from reelgrove.operators.recommender.matrix import AlsSettings, FitSpec
from reelgrove.operators.recommender.tuning import cross_validate_als
from reelgrove.operators.splits import random_split, union_splits
from reelgrove.plans import recommender as jobs
from reelgrove.queries import streams
from reelgrove.queries import als as queries
from reelgrove.queries.shared import load_saved_recommender, load_valid_ratings
from reelgrove.session import session_settings
from reelgrove.sources.tables import read_table
from tests import brute_force
from tests.brute_force import (
    assert_vectors_close,
    solve_ridge_factors,
    read_valid_ratings,
    vectors,
)
from tests.comparing import rows_of
from tests.helpers import (
    Stopped,
    finished_stages,
    get_physical_plan,
    read_records,
    spy_on,
    raise_on_nth_call,
)


def load_movie_factors(data_dir: str) -> dict:
    return vectors(read_records(data_dir, "movie_factors"), "movie_id")


def split_factors_by_side(factors_df) -> tuple[dict, dict]:
    rows = factors_df.collect()
    return tuple(
        vectors((r for r in rows if r.side == side), "id") for side in ("user", "movie")
    )


def check_two_iterations(spark, data_dir: str) -> None:
    initial_factors = load_movie_factors(data_dir)
    ratings = [
        row
        for row in read_valid_ratings(data_dir)
        if row["movie_id"] in initial_factors
    ]
    is_held_out = "line_id % 5 = 0 OR user_id = 2 OR movie_id = 4"
    df = load_valid_ratings(spark, data_dir).filter(
        col("movie_id").isin(list(initial_factors))
    )
    held_out_ids = {row.line_id for row in df.filter(is_held_out).collect()}
    train = [row for row in ratings if row["line_id"] not in held_out_ids]
    users, movies, train_rmse, loss = next(
        islice(brute_force.iterate_als(train, initial_factors), 1, None)
    )

    with rating_matrix(df, 10, part=expr(is_held_out)) as matrix:
        initial_factors_df = read_table(spark, data_dir, "movie_factors")
        step = matrix.fit(AlsSettings(10, 2, 0.1), start=initial_factors_df, held_out=1)
        errors = step.held_out_errors()
    model = step.model()
    assert_vectors_close(vectors(model.users.collect(), "user_id"), users)
    rated_movies = {row["movie_id"]: movies[row["movie_id"]] for row in train}
    assert_vectors_close(vectors(model.movies.collect(), "movie_id"), rated_movies)
    assert step.n_ratings == len(train)
    assert (step.train_rmse, step.loss) == pytest.approx((train_rmse, loss))
    expected_errors = rmse(model, df.filter(is_held_out)).first()
    assert (errors.n_rows, errors.n_scored, errors.rmse) == pytest.approx(
        expected_errors[:3]
    )
    assert errors.n_scored < errors.n_rows


def test_both_layouts_match_reference_implementation(spark, odd_dir, either_route):
    check_two_iterations(spark, odd_dir)


@pytest.mark.parametrize("ratings_per_task", [100, 10**6])
def test_fit_is_independent_of_task_block_and_batch_sizes(
    spark, odd_dir, monkeypatch, ratings_per_task
):
    monkeypatch.setattr(blocked_matrix, "MAX_RATINGS_PER_TASK", ratings_per_task)
    monkeypatch.setattr(blocked_matrix, "CELLS_PER_BLOCK", 10)
    monkeypatch.setattr(blocked_matrix, "SHARE_BYTES_PER_BATCH", 320)
    monkeypatch.setattr(blocked_matrix, "MAX_SUMMED_BYTES", 3000)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        check_two_iterations(spark, odd_dir)


def test_long_tail_layout_matches_default_with_skewed_users(spark):
    df = spark.range(2000).selectExpr(
        "if(id % 3 = 0, 0, id % 101) AS user_id",
        "CASE WHEN id % 101 < 4 OR id % 70 = 0 THEN id + 1000 "
        "WHEN id % 11 = 0 THEN 100 + id % 47 ELSE id % 13 END AS movie_id",
        "double(1 + id % 7 % 5) AS rating",
        "id % 10 = 0 AS is_test",
    )

    def fit() -> tuple:
        with rating_matrix(df, 3, part=df.is_test) as matrix:
            assert not matrix.blocks.isEmpty()
            step = matrix.fit(AlsSettings(3, 2, 0.1), held_out=1)
            metrics = step.n_ratings, step.loss, *step.held_out_errors()
            return (
                type(matrix),
                metrics,
                *split_factors_by_side(step.model().as_table()),
            )

    layout, metrics, users, movies = fit()
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "640"}):
        tail_layout, tail_metrics, tail_users, tail_movies = fit()
    assert tail_layout != layout and tail_metrics == pytest.approx(metrics)
    assert_vectors_close(tail_users, users)
    assert_vectors_close(tail_movies, movies)


def test_joining_tail_vectors_does_not_shuffle_cached_blocks(spark):
    df = spark.range(400).selectExpr(
        "id % 97 AS user_id", "id % 60 AS movie_id", "3D AS rating"
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "640"}):
        with rating_matrix(df, 3) as matrix:
            assert matrix._heavy is None
            movies_df = matrix.movie_ids.withColumn("features", lit([1.0, 2.0, 3.0]))
            joined_df = matrix._with_tail(3, movies_df)
            plan_above_scan, scan, _ = get_physical_plan(joined_df).partition(
                "InMemoryTableScan"
            )
            assert scan and "Exchange" not in plan_above_scan
            n_tail_vectors = joined_df.agg(F.sum(size("tail_vectors")) / 3).first()[0]
            assert 40 <= n_tail_vectors <= 40 * matrix.blocks.count()
            assert matrix.fit(AlsSettings(3, 1, 0.1)).n_ratings == 400


def test_every_iteration_stage_runs_multiple_tasks(spark, supplied_dir):
    sc = spark.sparkContext
    with rating_matrix(load_valid_ratings(spark, supplied_dir), 5) as matrix:
        steps = matrix.iterate(5, 0.1)
        next(steps)
        sc.setJobGroup("one-iteration", "")
        next(steps)
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    spark_jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("one-iteration"))
    stages = [
        tracker.getStageInfo(stage_id)
        for job in spark_jobs
        for stage_id in job.stageIds
    ]
    task_counts = [stage.numTasks for stage in stages if stage.numCompletedTasks]
    assert len(task_counts) >= 2 and min(task_counts) >= 2


@pytest.mark.parametrize(("summed_bytes", "passes"), [(2**20, 2), (600, 6)])
def test_batched_fits_match_separate_fits(
    spark, odd_dir, monkeypatch, summed_bytes, passes
):
    def get_metrics(step) -> tuple:
        return step.n_ratings, step.loss, *step.held_out_errors()

    monkeypatch.setattr(blocked_matrix, "MAX_SUMMED_BYTES", summed_bytes)
    fits = [FitSpec(0.05, 1), FitSpec(2.0, 1), FitSpec(0.05, 2)]
    with rating_matrix(
        load_valid_ratings(spark, odd_dir), 3, part=col("line_id") % 5
    ) as matrix:
        expected = [
            get_metrics(matrix.fit(AlsSettings(3, 2, fit.reg), fit.held_out))
            for fit in fits
        ]
        solve_calls = spy_on(monkeypatch, blocked_matrix.BlockedMatrix, "_solve_movies")
        _, batched_steps = islice(matrix.iterate_together(3, fits), 2)
        assert list(map(get_metrics, batched_steps)) == list(
            map(pytest.approx, expected)
        )
    assert len(solve_calls) == passes


def test_batched_fits_shuffle_fewer_partial_sums_than_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(blocked_matrix, "MIN_WORK_PER_TASK", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    df = spark.range(6000).selectExpr(
        "id div 20 AS user_id",
        "id % 20 AS movie_id",
        "double(1 + id % 7 % 5) AS rating",
    )
    fits = [FitSpec(reg) for reg in (0.05, 0.1, 1.0, 5.0, 10.0)]
    with rating_matrix(df, 3) as matrix:
        expected_losses = [matrix.fit(AlsSettings(3, 1, fit.reg)).loss for fit in fits]
        steps = matrix.iterate_together(3, fits)
        with finished_stages(spark) as stages:
            batched_steps = next(steps)
    assert [step.loss for step in batched_steps] == pytest.approx(
        expected_losses, rel=1e-12
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 2 * 20 * len(fits)
    assert max(stage.numTasks() for stage in stages) == 10


def make_ratings_with_rare_movies(spark, n_rare: int):
    """Generate ratings for 13 popular movies and `n_rare` movies with one rating each."""
    return spark.range(2000 + n_rare).selectExpr(
        "id AS line_id",
        "id % 101 AS user_id",
        "if(id < 2000, id % 13, id) AS movie_id",
        "double(1 + id % 7 % 5) AS rating",
    )


def test_iteration_does_not_collect_rare_movie_factors(spark):
    n_rare, rank = 20_000, 20
    with rating_matrix(make_ratings_with_rare_movies(spark, n_rare), rank) as matrix:
        with finished_stages(spark) as stages:
            assert matrix.fit(AlsSettings(rank, 1, 0.1)).n_ratings == 2000 + n_rare
    assert sum(stage.resultSize() for stage in stages) < 8 * rank * n_rare / 4


def test_cross_validation_does_not_collect_rare_movie_factors(spark):
    n_rare, rank = 20_000, 20
    with finished_stages(spark) as stages:
        folds_df = cross_validate_als(
            make_ratings_with_rare_movies(spark, n_rare), AlsSettings(rank, 1, 0.1)
        )
    assert [fold.n_test for fold in folds_df.collect()] == [4400] * 5
    assert sum(stage.resultSize() for stage in stages) < 8 * rank * n_rare


def test_cross_validation_does_not_collect_factors_above_broadcast_limit(spark):
    n_head, rank = 5000, 20
    df = spark.range(40_000).selectExpr(
        "id AS line_id",
        "id % 101 AS user_id",
        "id % 7001 AS movie_id",
        "1D + id % 7 % 5 AS rating",
    )
    settings = AlsSettings(rank, 1, 0.1)
    expected = rows_of(cross_validate_als(df, settings, folds=2))
    with session_settings(
        spark, {BROADCAST_LIMIT_SETTING: str(8 * (rank + 1) * n_head)}
    ):
        with finished_stages(spark) as stages:
            folds_df = cross_validate_als(df, settings, folds=2)
    assert rows_of(folds_df) == [pytest.approx(fold, rel=1e-9) for fold in expected]
    assert max(stage.resultSize() for stage in stages) < 8 * rank * n_head / 2


@pytest.mark.parametrize("max_collected", [0, 5])
def test_routed_layout_matches_default(spark, monkeypatch, max_collected):
    monkeypatch.setattr(blocked_matrix, "MAX_RATINGS_PER_TASK", 800)
    monkeypatch.setattr(blocked_matrix, "CELLS_PER_BLOCK", 50)
    df = make_ratings_with_rare_movies(spark, 200)
    fits = [FitSpec(0.05, 1), FitSpec(2.0, 2)]

    def fit() -> tuple:
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
        ):
            with rating_matrix(df, 3, part=df.line_id % 5) as matrix:
                _, steps = islice(matrix.iterate_together(3, fits), 2)
                metrics = [
                    x
                    for s in steps
                    for x in (s.n_ratings, s.loss, *s.held_out_errors())
                ]
        return (
            type(matrix),
            metrics,
            *split_factors_by_side(steps[1].model().as_table()),
        )

    _, metrics, users, movies = fit()
    monkeypatch.setattr(routed_matrix, "MAX_COLLECTED_MOVIES", max_collected)
    layout, routed_metrics, routed_users, routed_movies = fit()
    assert layout is routed_matrix.RoutedMatrix
    assert routed_metrics == pytest.approx(metrics, rel=1e-12)
    assert_vectors_close(routed_users, users)
    assert_vectors_close(routed_movies, movies)


def test_high_rank_does_not_affect_layout_of_lower_ranks(spark):
    df = spark.range(300).selectExpr(
        "id % 7 AS user_id", "id % 40 AS movie_id", "3D AS rating"
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(40 * 8 * 26)}):
        with rating_layouts(df) as get_layout:
            high_rank_layout = get_layout(26)
            assert get_layout(5) is get_layout(25) is not high_rank_layout
            assert type(get_layout(25)) is blocked_matrix.BlockedMatrix
            assert high_rank_layout._head.movie_ids.count() == 38


def test_clearing_cache_during_fit_does_not_change_model(spark, odd_dir):
    with rating_matrix(load_valid_ratings(spark, odd_dir), 3) as matrix:
        expected_model = matrix.fit(AlsSettings(3, 2, 0.1)).model()
        steps = matrix.iterate(3, 0.1)
        next(steps)
        spark.catalog.clearCache()
        assert rows_of(next(steps).model().as_table()) == rows_of(
            expected_model.as_table()
        )


def test_warm_start_matches_reference_and_keeps_unrated_movies(spark, odd_dir):
    expected = brute_force.iterate_als(
        read_valid_ratings(odd_dir), load_movie_factors(odd_dir)
    )
    users, movies, *_ = next(islice(expected, 14, None))
    factors_df = queries.als_warm_start(spark, odd_dir)
    actual_users, actual_movies = split_factors_by_side(factors_df)
    assert_vectors_close(actual_users, users)
    assert_vectors_close(actual_movies, movies)
    assert factors_df.filter("side = 'movie' AND id = 500").first().n_ratings == 0


def test_interrupted_warm_start_resumes_to_same_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_warm_start(output_name: str):
        input_paths = f"{odd_dir}/ratings.parquet", f"{odd_dir}/movie_factors.parquet"
        result = jobs.warm_start_job(
            spark, *input_paths, str(tmp_path / output_name), iterations=5, save_every=2
        )
        return result.report["resumed_after"], rows_of(
            FactorModel.load(spark, result.path("model")).as_table()
        )

    _, expected_factors = run_warm_start("unbroken")
    raise_on_nth_call(monkeypatch, blocked_matrix.BlockedMatrix, "_solve_movies", 4)
    with pytest.raises(Stopped):
        run_warm_start("stopped")
    assert run_warm_start("stopped") == (2, expected_factors)


def test_convergence_trace_stops_when_loss_plateaus(spark, odd_dir):
    trace = rows_of(queries.als_convergence_trace(spark, odd_dir))
    expected = brute_force.iterate_als(
        read_valid_ratings(odd_dir), load_movie_factors(odd_dir)
    )
    for iteration, (row, (*_, train_rmse, loss)) in enumerate(zip(trace, expected), 1):
        assert row == pytest.approx((iteration, train_rmse, loss), rel=1e-9)
    *loss_ratios, final_ratio = (
        curr[2] / prev[2] for prev, curr in zip(trace, trace[1:])
    )
    assert max(loss_ratios) < 0.999 <= final_ratio <= 1


def test_fold_in_adds_new_users_to_model_copy(spark, odd_dir, either_route, tmp_path):
    known_users = vectors(read_records(odd_dir, "user_factors"), "user_id")
    new_ratings = [
        row for row in read_valid_ratings(odd_dir) if row["user_id"] not in known_users
    ]
    expected = solve_ridge_factors(new_ratings, "user_id", load_movie_factors(odd_dir))
    model = load_saved_recommender(spark, odd_dir)
    result = jobs.fold_in_job(spark, f"{odd_dir}/ratings.parquet", model, str(tmp_path))
    assert_vectors_close(
        vectors(result.tables["new_users"].collect(), "user_id"), expected
    )
    all_users = FactorModel.load(spark, result.path("model")).users.collect()
    assert_vectors_close(
        vectors(all_users, "user_id"), known_users | expected, tolerance=1e-6
    )


def test_streaming_user_factors_fit_cumulative_ratings(spark, odd_dir, either_route):
    movies = load_movie_factors(odd_dir)
    ratings = read_valid_ratings(odd_dir)
    users = streams.stream_user_factors(spark, odd_dir).collect()
    assert_vectors_close(
        vectors(users, "user_id"), solve_ridge_factors(ratings, "user_id", movies)
    )
    counts = Counter(row["user_id"] for row in ratings if row["movie_id"] in movies)
    assert {user.user_id: user.n_ratings for user in users} == counts


def test_trained_model_keeps_all_ids_and_matches_final_ridge_solution(spark, odd_dir):
    ratings = read_valid_ratings(odd_dir)
    factors_df = queries.als_train(spark, odd_dir)
    users, movies = split_factors_by_side(factors_df)
    assert_vectors_close(
        movies, solve_ridge_factors(ratings, "movie_id", users), tolerance=1e-5
    )
    counts = Counter(
        (side, row[f"{side}_id"]) for row in ratings for side in ("user", "movie")
    )
    assert {(row.side, row.id): row.n_ratings for row in factors_df.collect()} == counts


def test_factors_stay_finite_with_outlier_rating(spark):
    df = spark.range(60).selectExpr(
        "id % 6 AS user_id",
        "id % 7 AS movie_id",
        "if(id = 0, 1e12, double(id % 5)) AS rating",
    )
    model = train_als(df, AlsSettings(4, 3, 0.1))
    assert np.isfinite([row.features for row in model.as_table().collect()]).all()


def test_held_out_rmse_is_no_worse_than_mllib(spark, supplied_dir):
    df = random_split(
        load_valid_ratings(spark, supplied_dir).filter(
            "user_id < 2e9 AND movie_id < 2e9"
        )
    )
    train_df = union_splits(df, "train")
    test_df = union_splits(df, "test")
    mllib_als = ALS(
        rank=10, maxIter=10, regParam=0.1, userCol="user_id", itemCol="movie_id", seed=1
    )
    baseline = rmse(FactorModel.from_mllib(mllib_als.fit(train_df)), test_df).first()
    actual = rmse(train_als(train_df, AlsSettings(10, 10, 0.1)), test_df).first()
    assert actual.n_scored == baseline.n_scored and actual.rmse <= baseline.rmse < 0.85


def test_cross_validation_beats_mean_baseline_on_every_fold(spark, supplied_dir):
    ratings = read_records(supplied_dir, "ratings")
    rows = [
        (1 + i * 5 // len(ratings), row)
        for i, row in enumerate(ratings)
        if brute_force.is_usable(row)
    ]
    results = queries.als_cross_validation(spark, supplied_dir).collect()
    assert [result.fold for result in results] == [1, 2, 3, 4, 5]
    for result in results:
        train = [row for fold, row in rows if fold != result.fold]
        test = [row for fold, row in rows if fold == result.fold]
        users, movies = ({row[key] for row in train} for key in ("user_id", "movie_id"))
        scored_ratings = np.array(
            [
                r["rating"]
                for r in test
                if r["user_id"] in users and r["movie_id"] in movies
            ]
        )
        mean = np.mean([row["rating"] for row in train])
        assert (result.n_test, result.n_scored) == (len(test), len(scored_ratings))
        baseline_rmse = math.sqrt(((scored_ratings - mean) ** 2).sum() / len(test))
        assert result.baseline_rmse == pytest.approx(baseline_rmse)
        assert result.rmse < 0.85 * result.baseline_rmse
        assert result.mean_rmse == pytest.approx(np.mean([r.rmse for r in results]))


def test_each_holdout_is_predicted_from_its_own_training_set(spark, supplied_dir):
    user_counts, rows = Counter(), []
    for row in read_records(supplied_dir, "ratings"):
        user_counts[row["user_id"]] += 1
        if brute_force.is_usable(row):
            rows.append(((user_counts[row["user_id"]] - 1) // 10, row))
    predictions = queries.als_holdout_predictions(spark, supplied_dir).collect()
    for test_bucket, set_name in enumerate(["ua", "ub"]):
        users, movies = (
            {r[key] for b, r in rows if b != test_bucket}
            for key in ("user_id", "movie_id")
        )
        actual = [row for row in predictions if row.set_name == set_name]
        assert {row.line_id: row.is_scored for row in actual} == {
            row["line_id"]: row["user_id"] in users and row["movie_id"] in movies
            for bucket, row in rows
            if bucket == test_bucket
        }
        errors = [row.prediction - row.rating for row in actual if row.is_scored]
        rating_stddev = np.std([row["rating"] for _, row in rows])
        assert 0.6 < np.sqrt(np.mean(np.square(errors))) < 0.85 * rating_stddev


def test_unscored_rows_count_as_zero_error_in_overall_rmse(spark):
    model = FactorModel.from_tables(
        spark.createDataFrame([(1, [1.0] * 40)], "user_id long, features array<float>"),
        spark.createDataFrame(
            [(1, [3.0] + [0.0] * 39), (2, [0.0] * 39 + [4.0])],
            "movie_id long, features array<float>",
        ),
    )
    df = spark.createDataFrame(
        [(1, 1, 1, 4.0), (2, 1, 2, 2.0), (3, 1, 9, 5.0), (4, 9, 1, 1.0)],
        "line_id long, user_id long, movie_id long, rating double",
    )
    assert rows_of(predict(model, df).select("line_id", "prediction")) == [
        (1, 3.0),
        (2, 4.0),
    ]
    assert tuple(rmse(model, df).first()) == pytest.approx((4, 2, 1.118034, 1.581139))


@pytest.mark.parametrize(
    "query",
    [
        queries.recommendation_job,
        queries.als_convergence_trace,
        queries.fold_in_new_users,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
