"""Test the command-line interface."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from reelgrove.cli import JOBS, STREAMS, main
from reelgrove.queries.shared import load_saved_recommender
from reelgrove.streaming.ratings import ingest_tables
from tests.comparing import rows_of
from tests.helpers import write_lines, read_output_lines


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> dict:
        assert main(command.split()) == 0
        return json.loads(capsys.readouterr().out.splitlines()[0])

    return run_command


@pytest.fixture
def ratings(tmp_path) -> str:
    lines = [f"{i % 5}\t{i % 7}\t{1 + i % 5}\t{i}" for i in range(60)]
    return write_lines(tmp_path / "inbox" / "ratings.tsv", lines)


@pytest.mark.parametrize("command", [*JOBS, *STREAMS])
def test_every_command_supports_help_and_requires_arguments(command, capsys):
    for argv, exit_code in (([command, "--help"], 0), ([command], 2)):
        with pytest.raises(SystemExit) as exc_info:
            main(argv)
        assert exc_info.value.code == exit_code
    assert "required" in capsys.readouterr().err


def test_word_count_fails_when_output_exists(run, tmp_path, capsys):
    text_path = write_lines(tmp_path / "text", ["a a"])
    command = f"word-count --files {text_path} --output {tmp_path}/out"
    assert read_output_lines(run(command)["folder"]) == ["(a,2)"]
    assert main(command.split()) == 1
    assert "already exists" in capsys.readouterr().err


def test_holdout_accepts_numeric_and_file_arguments(run, ratings, tmp_path):
    report = run(
        f"holdout --output {tmp_path}/ua --start 1 --stop 2 --max-test -1 --files {ratings}"
    )
    assert len(read_output_lines(f"{report['folder']}/lines/side=test")) == 10


def test_tuned_model_recommends_for_requested_ids(spark, run, ratings, tmp_path):
    tuning_report = run(
        f"evaluate-als --ratings {ratings} --output {tmp_path}/tuned --strict --grid-rank 2 "
        "--grid-iterations 2 --grid-reg 0.05 9 --sweeps-rank --sweeps-iterations --sweeps-reg"
    )
    assert (
        tuning_report["rank"],
        tuning_report["reg"],
        tuning_report["n_ratings"],
    ) == (2, 0.05, 60)
    movies_path = write_lines(tmp_path / "titles", ["3|Third"])
    report = run(
        f"answer --model {tuning_report['folder']}/model --movies {movies_path} --output {tmp_path}/answers "
        "--for-movies 3 --k 1 --show 5"
    )
    recommendations_df = spark.read.parquet(f"{report['folder']}/answers")
    assert rows_of(recommendations_df.select("user_id", "title")) == [(4, "Third")]


def test_stream_terminates_after_processing_available_files(spark, ratings, tmp_path):
    command = f"stream-ingest-ratings --inbox {tmp_path}/inbox --output {tmp_path}/out"
    assert main(command.split()) == 0
    assert ingest_tables(spark, f"{tmp_path}/out")["ratings"].read().count() == 60


def test_tree_trained_on_labeled_file_scores_unlabeled_file(spark, run, tmp_path):
    def make_line(url: str, measure: int, *label: str) -> str:
        return "\t".join([url, "1", "{}", "news", *[str(measure)] * 22, *label])

    labeled = ["header", *(make_line("seen", i % 2, str(i % 2)) for i in range(20))]
    labeled = write_lines(tmp_path / "labeled", labeled)
    unlabeled = write_lines(
        tmp_path / "crawled", ["header", make_line("a", 0), make_line("b", 1)]
    )
    run(f"train-classifier --pages {labeled} --output {tmp_path}/tree --max-depth 1")
    model_path = run(f"current --output {tmp_path}/tree")["folder"] + "/model"
    report = run(
        f"score-pages --pages {unlabeled} --model {model_path} --output {tmp_path}/out --strict"
    )
    predictions_df = spark.read.parquet(f"{report['folder']}/pages").select(
        "url", "class_name"
    )
    assert rows_of(predictions_df) == [("a", "ephemeral"), ("b", "evergreen")]


def test_classifier_with_five_numeric_features_is_evaluated_and_survives_failed_retrain(
    run, tmp_path
):
    lines = [
        "\t".join(["u", "1", "{}", "news", *"????", *[str(i % 2)] * 2])
        for i in range(20)
    ]
    labeled = write_lines(tmp_path / "labeled", ["header", *lines, "cut"])
    train_command = f"train-classifier --pages {labeled} --output {tmp_path}/tree"
    run_dir = run(f"{train_command} --n-numeric 5")["folder"]
    report = run(
        f"evaluate-classifier --model {run_dir}/model --labeled {labeled} --output {tmp_path}/auc"
    )
    assert (report["auc"], report["tp"], report["n_rejected"]) == (1.0, 10, 1)

    assert main(train_command.split()) == 1
    assert run(f"current --output {tmp_path}/tree")["folder"] == run_dir


def test_saved_recommender_is_evaluated_and_survives_failed_retrain(
    run, ratings, tmp_path
):
    train_command = (
        f"train-recommender --output {tmp_path}/als --rank 2 --iterations 2 --ratings"
    )
    train_report = run(f"{train_command} {ratings}")
    model_path = f"{train_report['folder']}/model"
    report = run(
        f"evaluate-recommender --model {model_path} --ratings {ratings} --output {tmp_path}/e"
    )
    assert report["rmse"] == pytest.approx(train_report["train_rmse"], rel=1e-4)

    assert (
        main([*train_command.split(), write_lines(tmp_path / "bad", ["nonsense"])]) == 1
    )
    assert run(f"current --output {tmp_path}/als")["folder"] == train_report["folder"]


@pytest.mark.parametrize(
    "command",
    [
        "train-recommender --iterations 1",
        "publish-recommendations --iterations 1 --movies {tables}/movies.parquet",
        "evaluate-holdouts --iterations 1",
        "fold-in --model {model}",
        "warm-start --iterations 1 --movie-factors {tables}/movie_factors.parquet",
        "evaluation-splits",
        "stable-split",
        "export-ratings",
        "rating-sketches",
    ],
)
def test_commands_validate_rating_files_consistently(
    spark, run, odd_dir, tmp_path, command
):
    lines = [f"{i % 2}\t{i % 7}\t{1 + i % 5}" for i in range(50)]
    path = write_lines(tmp_path / "three-fields", [*lines, "1\t2\t?"])
    if "{model}" in command:
        load_saved_recommender(spark, odd_dir).save(str(tmp_path / "model"))
    command = command.format(tables=odd_dir, model=tmp_path / "model")
    command = f"{command} --ratings {path} --output {tmp_path}/out"
    assert main([*command.split(), "--strict"]) == 1
    quarantine_path = Path(run(command)["folder"], "quarantine")
    quarantine_df = spark.read.parquet(str(quarantine_path), recursiveFileLookup=True)
    assert rows_of(quarantine_df.select("line_id", "reason")) == [(51, "bad_rating")]


def test_invalid_movie_lines_are_quarantined_or_fail_strict_mode(
    spark, run, odd_dir, tmp_path
):
    load_saved_recommender(spark, odd_dir).save(str(tmp_path / "model"))
    movies_path = write_lines(tmp_path / "titles", ["3|Été", "no id"], "latin-1")
    command = (
        f"answer --model {tmp_path}/model --movies {movies_path} --output {tmp_path}/out "
        "--for-movies 3 --k 1 --encoding ISO-8859-1"
    )
    assert main([*command.split(), "--strict"]) == 1
    run_dir = run(command)["folder"]
    assert rows_of(spark.read.parquet(f"{run_dir}/answers").select("title")) == [
        ("Été",)
    ]
    assert rows_of(spark.read.parquet(f"{run_dir}/quarantine").select("line")) == [
        ("no id",)
    ]


def test_unwritable_output_path_raises(run, ratings):
    with pytest.raises(Py4JJavaError):
        run(
            f"holdout --output {ratings}/below --start 1 --stop 2 --max-test 0 --files {ratings}"
        )
