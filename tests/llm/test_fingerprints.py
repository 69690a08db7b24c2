"""Tests for scaled sketches and their containment and Jaccard similarity estimates."""

import pytest
from pyspark.sql.functions import array, col, lit

from reelgrove.llm.fingerprints import (
    containment,
    merge_sketches,
    jaccard_similarity,
    sketch_documents,
    compute_sketch,
)
from reelgrove.sources.tables import create_local_df
from tests.helpers import get_physical_plan
from tests.llm.brute_force import words
from tests.llm.corpora import generate_text


def shingles(text: str | None) -> set[tuple]:
    tokens = words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def compute_similarities(spark, pairs, fraction: float) -> list[tuple]:
    texts = create_local_df(spark, pairs, "one string, other string")
    sketches = texts.select(
        *(compute_sketch(col(n), fraction).alias(n) for n in texts.columns)
    )
    cols = col("one"), col("other")
    return [
        tuple(row)
        for row in sketches.select(
            containment(*cols), jaccard_similarity(*cols)
        ).collect()
    ]


def test_full_sketches_give_exact_similarities(spark):
    pairs = [
        (generate_text(1, 300), generate_text(1, size) + " " + generate_text(2, 100))
        for size in (0, 50, 299, 900)
    ]
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs]
    expected = [(len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in shingle_sets]
    assert compute_similarities(spark, pairs, 1) == expected


def test_containment_with_very_different_document_lengths(spark):
    book = generate_text(3, 60_000)
    excerpt = generate_text(3, 800)
    half_quoted = excerpt + "\n" + generate_text(4, 800)
    pairs = [
        (excerpt, book),
        (half_quoted, book),
        (generate_text(5, 800), book),
        (book, excerpt),
    ]
    actual = [score for score, _ in compute_similarities(spark, pairs, 1 / 8)]
    assert actual == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        pytest.approx(800 / 60_000, rel=0.3),
    ]


def test_short_and_empty_texts(spark):
    pairs = [("a b", "a  b"), ("a b", "a c"), (None, " "), ("", "a"), ("a", None)]
    assert compute_similarities(spark, pairs, 1 / 1000) == [
        (1, 1),
        (0, 0),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_sketches_keep_all_hashes_below_threshold_and_merge_exactly(spark):
    tokens = words(generate_text(6, 2_000))
    text, prefix, suffix = (
        lit(" ".join(part)) for part in (tokens, tokens[:900], tokens[896:])
    )
    all_hashes, sketch, merged, downsampled = (
        spark.range(1)
        .select(
            compute_sketch(text, 1),
            compute_sketch(text),
            merge_sketches(array(compute_sketch(prefix), compute_sketch(suffix))),
            merge_sketches(array(compute_sketch(text, 1 / 2))),
        )
        .first()
    )
    assert (
        sketch
        == merged
        == downsampled
        == [value for value in all_hashes if value < 2**60]
    )


def test_handles_edge_case_tables(awkward):
    sketched = sketch_documents(
        awkward.docs.withColumn("sketch", lit("old")), fraction=1
    )
    assert sketched.columns == [*awkward.docs.columns, "sketch"]
    assert not any(
        node in get_physical_plan(sketched) for node in ("Python", "Exchange")
    )
    rows = sketched.collect()
    assert len(rows) == len(awkward.rows)
    assert all(len(row.sketch) == len(shingles(row.text)) for row in rows)
