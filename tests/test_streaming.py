"""Streams run in several batches, and a stop at the worst moment loses and repeats nothing."""

from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from reelgrove.operators.recommender.factors import FactorModel
from reelgrove.operators.recommender.matrix import AlsSettings
from reelgrove.queries import streams as queries
from reelgrove.queries.shared import load_saved_classifier, load_saved_recommender
from reelgrove.sources import files
from reelgrove.sources.incremental import IncrementalTable
from reelgrove.sources.tables import SCHEMAS, create_local_df, read_table
from reelgrove.streaming import pages, ratings, recommender, words
from reelgrove.streaming.feeds import (
    read_parquet_stream,
    read_text_stream,
    replay_as_stream,
    replay_in_ranges,
)
from tests.brute_force import rank_candidates, read_valid_ratings, vectors
from tests.comparing import assert_tables_equal, rows_of
from tests.helpers import Stopped, spy_on, raise_on_nth_call, write_lines

# Each stream's table, and how to get the arguments that stand between its rows and its output.
STREAMING_CASES = {
    words.count_words: ("text_lines", lambda spark, folder: []),
    ratings.ingest_ratings: ("rating_lines", lambda spark, folder: []),
    ratings.track_current_ratings: ("ratings", lambda spark, folder: []),
    ratings.track_user_holdout: ("ratings", lambda spark, folder: []),
    pages.classify_pages: (
        "unlabeled_pages",
        lambda spark, folder: [load_saved_classifier(spark, folder)],
    ),
    recommender.track_daily_errors: (
        "ratings",
        lambda spark, folder: [load_saved_recommender(spark, folder)],
    ),
    recommender.track_user_factors: (
        "ratings",
        lambda spark, folder: [f"{folder}/movie_factors.parquet"],
    ),
    recommender.serve_requests: (
        "rec_requests",
        lambda spark, folder: [
            load_saved_recommender(spark, folder),
            f"{folder}/movies.parquet",
        ],
    ),
}


@pytest.mark.parametrize("start", STREAMING_CASES, ids=lambda start: start.__name__)
def test_a_stop_between_storing_and_checkpointing_changes_nothing(
    spark, odd_dir, tmp_path, monkeypatch, start
):
    table, arguments_for = STREAMING_CASES[start]
    arguments = [
        replay_as_stream(read_table(spark, odd_dir, table), str(tmp_path / "inbox"))
    ]
    arguments += arguments_for(spark, odd_dir)
    unbroken = start(*arguments, str(tmp_path / "unbroken"))
    expected = unbroken.finish()
    assert unbroken.query.lastProgress.batchId >= 2

    add = IncrementalTable.add

    def add_then_stop(stored, rows, batch_id, **options):
        added = add(stored, rows, batch_id, **options)
        if batch_id == 1:
            raise Stopped
        return added

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patched.setattr(IncrementalTable, "add", add_then_stop)
        start(*arguments, str(tmp_path / "stopped")).finish()
    for name, resumed in start(*arguments, str(tmp_path / "stopped")).finish().items():
        assert_tables_equal(resumed.toArrow(), expected[name].toArrow())


def test_counts_are_current_after_each_text_file(spark, tmp_path):
    write_lines(tmp_path / "inbox" / "first.txt", ["a b", ""])
    lines = read_text_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
    stream = words.count_words(lines, str(tmp_path / "out"), every="0 seconds")
    try:
        stream.query.processAllAvailable()
        assert rows_of(stream.tables["counts"].read()) == [("", 1), ("a", 1), ("b", 1)]
        write_lines(tmp_path / "second.txt", ["b c"])
        (tmp_path / "inbox" / "second.txt").hardlink_to(tmp_path / "second.txt")
        stream.query.processAllAvailable()
        assert rows_of(stream.tables["counts"].read()) == [
            ("", 1),
            ("a", 1),
            ("b", 2),
            ("c", 1),
        ]
    finally:
        stream.query.stop()


def test_the_server_follows_the_trainer_and_ignores_unfinished_models(
    spark, odd_dir, tmp_path, monkeypatch
):
    log = read_table(spark, odd_dir, "ratings")
    trainer = str(tmp_path / "trainer")

    def deliver(rows, table: str):
        rows.write.mode("append").parquet(str(tmp_path / table))
        return read_parquet_stream(
            spark, str(tmp_path / table), SCHEMAS[table], files_per_batch=100
        )

    def train(condition: str) -> None:
        arrived = deliver(log.filter(condition), "ratings")
        recommender.retrain(arrived, trainer, AlsSettings(3, 2, 0.1)).finish()

    def ask(*request_ids: int) -> list:
        asked = spark.createDataFrame(
            [(n, None, "1", 1, None) for n in request_ids], SCHEMAS["rec_requests"]
        )
        arguments = trainer, f"{odd_dir}/movies.parquet", str(tmp_path / "server")
        stream = recommender.serve_from_newest(
            deliver(asked, "rec_requests"), *arguments
        )
        return sorted(stream.finish()["answers"].collect())

    train("line_id <= 630")
    raise_on_nth_call(monkeypatch, files, "write_json", 1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        train("line_id > 630")
    assert {answer.model_version for answer in ask(1)} == {1}

    train("false")
    answers = ask(1, 2)
    assert [(a.request_id, a.model_version) for a in answers] == [(1, 1)] * 10 + [
        (2, 2)
    ] * 10
    newest = recommender.model_versions(spark, trainer).current()
    parameters = files.read_json(spark, f"{newest}/parameters.json")
    assert parameters["n_ratings"] == len(read_valid_ratings(odd_dir))
    model = FactorModel.load(spark, newest)
    user = vectors(model.users.collect(), "user_id")[1]
    movies = vectors(model.movies.collect(), "movie_id")
    assert [(a.movie_id, a.score) for a in answers[10:]] == rank_candidates(
        user, movies
    )[:10]


def test_a_small_addition_reaches_a_model_and_no_request_is_lost(
    spark, odd_dir, tmp_path
):
    trainer = str(tmp_path / "trainer")
    settings = AlsSettings(3, 3, 0.1)

    def deliver(rows: list[tuple], table: str):
        create_local_df(spark, rows, SCHEMAS[table]).write.mode("append").parquet(
            str(tmp_path / table)
        )
        return read_parquet_stream(
            spark, str(tmp_path / table), SCHEMAS[table], files_per_batch=100
        )

    def train_and_ask(log: list[tuple], requests: list[tuple]) -> dict:
        recommender.retrain(deliver(log, "ratings"), trainer, settings).finish()
        arguments = trainer, f"{odd_dir}/movies.parquet", str(tmp_path / "server")
        return recommender.serve_from_newest(
            deliver(requests, "rec_requests"), *arguments
        ).finish()

    early = [
        (1, None, "1", 777, None),
        (2, None, "2", 5, None),
        (3, None, "3", None, None),
    ]
    train_and_ask([(n, n // 20, n % 20, 1.0 + n % 5, n) for n in range(1000)], early)
    newcomer = [(n, 777, n % 20, 1.0 + n % 5, n) for n in range(1000, 1010)]
    tables = train_and_ask(newcomer, [(4, None, "1", 777, None), *early])

    assert (
        rows_of(tables["answers"].select("request_id", "model_version"))
        == [(4, 2)] * 10
    )
    assert rows_of(tables["unanswered"].select("request_id", "reason")) == [
        (1, "unknown_target"),
        (2, "no_target"),
        (3, "no_list_asked"),
    ]
    newest = recommender.model_versions(spark, trainer).current()
    parameters = files.read_json(spark, f"{newest}/parameters.json")
    assert (parameters["n_ratings"], parameters["iterations"]) == (1010, 3)
    assert parameters["train_rmse"] < 0.2


def test_requests_are_served_while_a_fit_is_under_way(
    spark, odd_dir, tmp_path, monkeypatch
):
    trainer = str(tmp_path / "trainer")
    settings = AlsSettings(3, 1, 0.1)
    log = read_table(spark, odd_dir, "ratings")
    waves = replay_in_ranges(log, str(tmp_path / "ratings"), "line_id", waves=2)
    recommender.retrain(next(waves), trainer, settings).finish()

    fitting = Event()
    may_finish = Event()
    save = FactorModel.save

    def save_when_allowed(model, *arguments):
        fitting.set()
        may_finish.wait(120)
        return save(model, *arguments)

    monkeypatch.setattr(FactorModel, "save", save_when_allowed)
    training = recommender.retrain(next(waves), trainer, settings)
    try:
        assert fitting.wait(120)
        requests = replay_as_stream(
            read_table(spark, odd_dir, "rec_requests"), str(tmp_path / "asked"), 1
        )
        arguments = trainer, f"{odd_dir}/movies.parquet", str(tmp_path / "server")
        answers = recommender.serve_from_newest(requests, *arguments).finish()[
            "answers"
        ]
        assert training.query.isActive
    finally:
        may_finish.set()
        training.finish()
    assert rows_of(answers.select("model_version").distinct()) == [(1,)]
    assert list(recommender.model_versions(spark, trainer).complete()) == [1, 2]


def test_later_requests_are_answered_by_later_models(spark, odd_dir):
    answers = rows_of(
        queries.stream_retrain_and_serve(spark, odd_dir).select(
            "request_id", "rank", "model_version"
        )
    )
    versions = [version for *_, version in answers]
    assert versions == sorted(versions) and set(versions) == {1, 2, 3}
    assert [rank for _, rank, _ in answers] == list(range(1, 11)) * (len(answers) // 10)


def test_serving_ranks_users_only_for_requested_movies_and_only_once(
    spark, tmp_path, monkeypatch
):
    def factors(key: str):
        return spark.range(1, 30).selectExpr(
            f"id AS {key}", "array(float(id), 1F) AS features"
        )

    inbox = str(tmp_path / "inbox")
    schema = SCHEMAS["rec_requests"]
    for batch, movie_ids in enumerate([(3, 4), (4, 5), (3, 99)]):
        rows = [
            (2 * batch + n, None, "2", None, movie) for n, movie in enumerate(movie_ids)
        ]
        create_local_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            inbox
        )
    ranked_movies = []
    recommend_users = recommender.recommend_users

    def recording(model: FactorModel, k: int):
        ranked_movies.extend(row.movie_id for row in model.movies.collect())
        return recommend_users(model, k)

    monkeypatch.setattr(recommender, "recommend_users", recording)
    batches = spy_on(monkeypatch, recommender, "answer_requests")
    model = FactorModel(factors("user_id"), factors("movie_id"), 2)
    requests = read_parquet_stream(spark, inbox, schema, 1)
    movies = create_local_df(spark, [], SCHEMAS["movies"])
    stream = recommender.serve_requests(
        requests, model, movies, str(tmp_path / "out"), k=2
    )
    answers = stream.finish()["answers"].select(
        "request_id", "movie_id", "rank", "user_id"
    )
    assert len(batches) == 3 and sorted(ranked_movies) == [3, 4, 5]
    assert rows_of(answers) == [
        (request, movie, rank, 30 - rank)
        for request, movie in enumerate([3, 4, 4, 5, 3])
        for rank in (1, 2)
    ]
