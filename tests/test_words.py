"""Tests for tokenization, saved word counts and the frequent-word sketch."""

import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from reelgrove.operators.words import explode_lines, find_frequent_words, tokenize
from reelgrove.plans.words import merge_word_counts_job, word_count_job
from reelgrove.queries import words as queries
from tests.comparing import rows_of, run_sql
from tests.helpers import write_lines, read_output_lines


def test_tokenize_drops_only_trailing_empty_tokens(spark):
    lines = spark.createDataFrame(
        [(1, " a  b  "), (2, ""), (3, "  "), (4, "a\tb")], ["line_id", "line"]
    )
    assert rows_of(tokenize(lines)) == [
        (1, 1, ""),
        (1, 2, "a"),
        (1, 3, ""),
        (1, 4, "b"),
        (2, 1, ""),
        (4, 1, "a\tb"),
    ]


@pytest.mark.parametrize(
    "text, lines",
    [
        ("a\r\nb\rc\n", ["a", "b", "c"]),
        ("\n\n", ["", ""]),
        ("\r\n", [""]),
        ("", []),
        (None, []),
    ],
)
def test_trailing_newline_does_not_add_empty_line(spark, text, lines):
    documents = spark.createDataFrame([(text,)], "text string")
    assert [row.line for row in explode_lines(documents).collect()] == lines


def test_counts_are_saved_unescaped(spark, tmp_path):
    text_path = write_lines(tmp_path / "text.txt", ["Go go go,", "", '"go" go'])
    run = word_count_job(spark, text_path, str(tmp_path / "counts"))
    assert sorted(read_output_lines(run.folder)) == [
        '("go",1)',
        "(,1)",
        "(Go,1)",
        "(go,,1)",
        "(go,2)",
    ]


def test_existing_output_folder_is_not_overwritten(spark, tmp_path):
    write_lines(tmp_path / "counts" / "part-00000", ["(old,1)"])
    with pytest.raises(FileExistsError, match="already exists"):
        word_count_job(
            spark, write_lines(tmp_path / "text.txt", ["new"]), str(tmp_path / "counts")
        )
    assert read_output_lines(tmp_path / "counts") == ["(old,1)"]


def test_other_write_failures_are_not_reported_as_file_exists_error(spark, tmp_path):
    text_path = write_lines(tmp_path / "text.txt", ["word"])
    with pytest.raises(Py4JJavaError):
        word_count_job(spark, text_path, f"{text_path}/below-a-file")


def test_merge_does_not_modify_saved_counts(spark, tmp_path):
    saved_lines = ["(,2)", "((a,1),3)", "(x\ty,1)"]
    write_lines(tmp_path / "saved" / "part-00000", saved_lines)
    text_path = write_lines(tmp_path / "text.txt", [" (a,1) new"])
    run = merge_word_counts_job(
        spark, str(tmp_path / "saved"), text_path, str(tmp_path / "merged")
    )
    assert sorted(read_output_lines(run.folder)) == [
        "((a,1),4)",
        "(,3)",
        "(new,1)",
        "(x\ty,1)",
    ]
    assert read_output_lines(tmp_path / "saved") == saved_lines


def assert_within_bounds(estimates_df, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    rows = rows_of(estimates_df)
    assert {word for word, n in exact_counts.items() if n >= 0.001 * total} <= {
        row[0] for row in rows
    }
    for word, estimate, n_total in rows:
        assert n_total == total
        assert (
            exact_counts[word] >= 0.0005 * total >= abs(estimate - exact_counts[word])
        )


@pytest.mark.parametrize("tables", ["supplied_dir", "odd_dir", "empty_dir"])
def test_frequent_word_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = dict(rows_of(run_sql(data_dir, queries.WORD_COUNTS_SQL)))
    assert_within_bounds(queries.approx_frequent_words(spark, data_dir), exact_counts)


def test_error_bounds_hold_when_vocabulary_exceeds_sketch_capacity(spark):
    words = [f"rare{i}" for i in range(200_000)] + [""] * 100_000
    words += [f"near{n}" for n in range(100, 500, 10) for _ in range(n)]
    random.Random(0).shuffle(words)
    lines = [
        (" ".join([*words[i : i + 1000], "end"]),) for i in range(0, len(words), 1000)
    ]
    skewed_df = (
        spark.createDataFrame(lines, ["line"])
        .repartition(3)
        .union(spark.range(0, 5, 1, 5).selectExpr("'  '"))
    )
    assert_within_bounds(
        find_frequent_words(skewed_df), Counter(words + ["end"] * len(lines))
    )
