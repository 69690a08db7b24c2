"""End-to-end tests for the recommender jobs, from input files to published outputs."""

import json
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from reelgrove.operators.recommender.als import train_als
from reelgrove.operators.recommender.factors import FactorModel, rmse
from reelgrove.operators.recommender.lists import build_requests
from reelgrove.operators.recommender.matrix import AlsSettings
from reelgrove.operators.recommender.tuning import AlsSearch
from reelgrove.operators.splits import random_split, union_splits
from reelgrove.operators.tuning import find_best_trial
from reelgrove.plans import recommender as jobs
from reelgrove.plans.run import JobRun
from reelgrove.queries import als as queries
from reelgrove.queries.ingest import LOADED_RATINGS_SQL, LOADED_TITLES_SQL
from reelgrove.queries.shared import load_valid_ratings
from reelgrove.sources.ratings import load_rating_log
from reelgrove.sources.versions import VersionedOutput
from tests.brute_force import rank_candidates, read_valid_ratings, vectors
from tests.comparing import rows_of, run_sql
from tests.helpers import Stopped, read_records, raise_on_nth_call, write_lines


@pytest.fixture
def rating_file(tmp_path) -> str:
    """Write a dense rank-2 rating matrix of 40 users and 25 movies and return its path."""
    rng = np.random.default_rng(0)
    ratings = rng.uniform(0, 1.6, size=(40, 2)) @ rng.uniform(0, 1.6, size=(2, 25))
    lines = [
        f"{user}\t{movie}\t{ratings[user, movie]:.3f}\t0"
        for user, movie in np.ndindex(ratings.shape)
    ]
    return write_lines(tmp_path / "ratings.tsv", lines)


def load_model_vectors(spark, run: JobRun) -> tuple[dict, dict]:
    model = FactorModel.load(spark, run.path("model"))
    return vectors(model.users.collect(), "user_id"), vectors(
        model.movies.collect(), "movie_id"
    )


@pytest.mark.parametrize(
    "metrics, lowest, highest",
    [
        ([0.7, 0.6, 0.7, 0.6], 1, 2),
        ([None, 0.5, None], 1, 1),
        ([None, None, None], 0, 2),
    ],
)
def test_find_best_trial_returns_first_minimum_or_last_maximum(
    metrics, lowest, highest
):
    assert find_best_trial(metrics, maximize=False) == lowest
    assert find_best_trial(metrics, maximize=True) == highest


def test_recommendation_job_answers_user_and_movie_requests(
    spark, rating_file, tmp_path
):
    catalogue = write_lines(
        tmp_path / "titles", [f"{movie}|Film {movie}|x" for movie in range(20)]
    )
    requests = build_requests(spark, users=[3, 999], movies=[24])
    run = jobs.recommendation_job(
        spark,
        rating_file,
        catalogue,
        requests.union(requests),
        str(tmp_path / "out"),
        AlsSettings(3, 4, 0.01),
    )
    users, movies = load_model_vectors(spark, run)
    expected_for_user = [
        (1, "1", rank, 3, movie, f"Film {movie}" if movie < 20 else None, score)
        for rank, (movie, score) in enumerate(rank_candidates(users[3], movies)[:10], 1)
    ]
    expected_for_movie = [
        (3, "2", rank, user, 24, None, score)
        for rank, (user, score) in enumerate(rank_candidates(movies[24], users)[:10], 1)
    ]
    assert (
        sorted(map(tuple, run.tables["answers"].collect()))
        == expected_for_user + expected_for_movie
    )
    report = json.loads(Path(run.path("report.json")).read_text())
    assert (report["n_ratings"], report["n_users"], report["n_movies"]) == (
        1000,
        40,
        25,
    )
    assert report["train_rmse"] < 0.1


def test_resumed_evaluation_skips_completed_trials(
    spark, rating_file, tmp_path, monkeypatch
):
    grid = {"rank": (1, 3), "iterations": (2, 4), "reg": (0.01, 1.0)}
    fitted = []
    original_run_family = AlsSearch._run_family

    def evaluate() -> JobRun:
        output_dir = str(tmp_path / "out")
        return jobs.als_evaluation_job(
            spark, rating_file, output_dir, grid, {"iterations": (1, 2)}, parallelism=1
        )

    def run_family_spy(search, family):
        fitted.extend(family)
        return original_run_family(search, family)

    monkeypatch.setattr(AlsSearch, "_run_family", run_family_spy)
    raise_on_nth_call(monkeypatch, AlsSearch, "_run_family", 3)
    with pytest.raises(Stopped):
        evaluate()
    run = evaluate()
    assert len(fitted) == len(set(fitted)) == 10

    trials = sorted(run.tables["grid"].collect())
    assert [trial[1:4] for trial in trials] == list(product(*grid.values()))
    [best_trial] = [trial for trial in trials if trial.is_best]
    assert best_trial == min(trials, key=lambda trial: trial.validation_rmse)
    assert [trial.test_rmse is not None for trial in trials] == [
        trial.is_best for trial in trials
    ]
    assert (
        run.report["n_train"] + run.report["n_validation"] + run.report["n_test"]
        == 1000
    )
    assert run.tables["sweeps"].filter("train_ms > 0 AND timing = 'alone'").count() == 2
    assert {trial.timing for trial in trials} == {"shared"}

    splits = random_split(load_rating_log(spark, rating_file, str(tmp_path / "bad")))
    standalone_model = train_als(
        union_splits(splits, "train"), AlsSettings(*best_trial[1:4])
    )
    for split, reported in (
        ("validation", best_trial.validation_rmse),
        ("test", best_trial.test_rmse),
    ):
        measured = rmse(standalone_model, union_splits(splits, split)).first().rmse
        assert measured == pytest.approx(reported, rel=1e-4)
    assert best_trial.test_rmse < 0.1


def test_sweeps_beat_mean_baseline_only_with_weak_regularisation(spark, supplied_dir):
    trials = queries.als_parameter_sweeps(spark, supplied_dir).collect()
    baseline_rmse = np.std([row["rating"] for row in read_valid_ratings(supplied_dir)])
    assert [trial.parameter for trial in trials] == ["rank"] * 6 + [
        "iterations"
    ] * 5 + ["reg"] * 5
    assert all((trial.rmse < baseline_rmse) == (trial.reg < 1) for trial in trials)
    assert trials[1].rmse == trials[7].rmse == trials[12].rmse
    assert 0 < trials[6].train_ms < trials[8].train_ms < trials[10].train_ms


def test_recommendations_and_factors_are_published_atomically(
    spark, odd_dir, tmp_path, monkeypatch
):
    def publish() -> JobRun:
        inputs = f"{odd_dir}/ratings.parquet", f"{odd_dir}/movies.parquet"
        return jobs.publish_recommendations_job(
            spark, *inputs, str(tmp_path), AlsSettings(4, 2, 0.1)
        )

    first_run = publish()
    raise_on_nth_call(monkeypatch, JobRun, "write", 1)
    with pytest.raises(Stopped):
        publish()
    assert VersionedOutput(spark, str(tmp_path)).current() == first_run.folder

    second_run = publish()
    recommendations = spark.read.parquet(
        f"{VersionedOutput(spark, str(tmp_path)).current()}/lists"
    )
    users, movies = load_model_vectors(spark, second_run)
    assert second_run.folder != first_run.folder
    assert rows_of(recommendations.drop("title")) == sorted(
        (user, rank, *entry)
        for user, vector in users.items()
        for rank, entry in enumerate(rank_candidates(vector, movies)[:10], 1)
    )


def test_als_trial_beats_mean_baseline_and_reports_training_time(spark, supplied_dir):
    [trial] = queries.als_trial(spark, supplied_dir).collect()
    baseline_rmse = np.std([row["rating"] for row in read_valid_ratings(supplied_dir)])
    assert (
        trial[:3] == AlsSettings()
        and trial.rmse < 0.85 * baseline_rmse
        and trial.train_ms > 0
    )


def test_recommendation_job_answers_only_requests_for_rated_ids(spark, odd_dir):
    valid_ratings = run_sql(odd_dir, LOADED_RATINGS_SQL).to_pydict()
    key_by_choice = {"1": "user_id", "2": "movie_id"}
    answerable_ids = {
        request["request_id"]
        for request in read_records(odd_dir, "rec_requests")
        if (key := key_by_choice.get(request["choice"]))
        and request[key] in valid_ratings[key]
    }
    answers = sorted(queries.recommendation_job(spark, odd_dir).collect())
    request_ranks = [(answer.request_id, answer.rank) for answer in answers]
    assert request_ranks == list(product(sorted(answerable_ids), range(1, 11)))
    titles = dict(rows_of(run_sql(odd_dir, LOADED_TITLES_SQL)))
    assert all(answer.title == titles.get(answer.movie_id) for answer in answers)


def test_default_grid_selects_one_best_trial_that_beats_mean_baseline(spark, large_dir):
    trials = sorted(queries.als_evaluation_job(spark, large_dir).collect())
    grid = product(range(5, 30, 5), range(5, 30, 5), [0.05, 0.1, 1, 5, 10])
    assert [trial[:4] for trial in trials] == [
        (n, *params) for n, params in enumerate(grid)
    ]
    [best_trial] = [trial for trial in trials if trial.is_best]
    assert best_trial == min(trials, key=lambda trial: trial.validation_rmse)
    ratings = run_sql(large_dir, LOADED_RATINGS_SQL)["rating"]
    assert best_trial.n_train + best_trial.n_validation + best_trial.n_test == len(
        ratings
    )
    assert best_trial.test_rmse < 0.85 * np.std(ratings)


def test_publishes_recommendations_for_every_user_with_valid_ratings(spark, odd_dir):
    recommendations = queries.retrain_and_publish_recommendations(spark, odd_dir)
    users = sorted({row["user_id"] for row in read_valid_ratings(odd_dir)})
    assert rows_of(recommendations.select("user_id", "rank")) == list(
        product(users, range(1, 11))
    )


def test_published_model_fits_ratings_and_recommends_high_scoring_movies(
    spark, supplied_dir, tmp_path
):
    inputs = f"{supplied_dir}/ratings.parquet", f"{supplied_dir}/movies.parquet"
    run = jobs.publish_recommendations_job(spark, *inputs, str(tmp_path))
    ratings = [row["rating"] for row in read_valid_ratings(supplied_dir)]
    model = FactorModel.load(spark, run.path("model"))
    metrics = rmse(model, load_valid_ratings(spark, supplied_dir)).first()
    assert metrics.n_scored == len(ratings) and metrics.rmse < 0.75 * np.std(ratings)
    assert np.mean(rows_of(run.tables["lists"].select("score"))) > np.mean(ratings)


def test_promotion_selects_model_with_lower_rmse_on_common_ratings(spark, supplied_dir):
    candidate, saved = sorted(
        queries.promote_recommender_job(spark, supplied_dir).collect()
    )
    train_rows = read_valid_ratings(supplied_dir)
    eval_rows = run_sql(supplied_dir, LOADED_RATINGS_SQL).to_pylist()

    def get_scored_mask(users: list[dict], movies: list[dict]) -> np.ndarray:
        users, movies = {row["user_id"] for row in users}, {
            row["movie_id"] for row in movies
        }
        return np.array(
            [row["user_id"] in users and row["movie_id"] in movies for row in eval_rows]
        )

    candidate_mask = get_scored_mask(train_rows, train_rows)
    saved_mask = get_scored_mask(
        read_records(supplied_dir, "user_factors"),
        read_records(supplied_dir, "movie_factors"),
    )
    assert candidate[:4] == (
        "candidate",
        len(eval_rows),
        candidate_mask.sum(),
        (candidate_mask & saved_mask).sum(),
    )
    assert saved[:4] == (
        "saved",
        len(eval_rows),
        saved_mask.sum(),
        (candidate_mask & saved_mask).sum(),
    )
    assert candidate.rmse_common < 0.85 * np.std([row["rating"] for row in train_rows])
    assert (
        saved.in_service
        != candidate.in_service
        == (candidate.rmse_common < saved.rmse_common)
    )


def test_worse_candidate_is_saved_but_not_promoted(spark, rating_file, tmp_path):
    train_run = jobs.train_recommender_job(
        spark, rating_file, str(tmp_path), AlsSettings(3, 3, 0.01)
    )
    saved_model = FactorModel.load(spark, train_run.path("model"))
    args = rating_file, rating_file, saved_model, str(tmp_path), AlsSettings(1, 1, 5.0)
    run = jobs.promote_recommender_job(spark, *args)
    assert run.report["in_service"] == "saved"
    assert rows_of(FactorModel.load(spark, run.path("model")).users) == rows_of(
        saved_model.users
    )
    assert FactorModel.load(spark, run.path("candidate")).rank == 1
