"""Tests for the quality classifier and its rule ensemble."""

from collections import Counter
from statistics import fmean
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from reelgrove.llm import quality_classifier, queries
from reelgrove.llm.quality_classifier import (
    filter_high_quality,
    score_quality,
    train_quality_model,
)
from reelgrove.llm.rule_ensemble import Condition, RuleEnsemble, RuleSearch
from reelgrove.session import session_settings
from reelgrove.sources.tables import create_local_df
from tests.helpers import get_physical_plan
from tests.llm.corpora import docs_from_texts, generate_text

FAST_RULE_SEARCH = RuleSearch(trees=6, iterations=15)
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy(spark, supplied_dir, supplied_texts, supplied_quality):
    result = queries.quality_scores(spark, supplied_dir)
    assert "Python" not in get_physical_plan(result)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == list(supplied_texts)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row.held_out and supplied_quality.get(row.doc_id) == label
        ]
        assert fmean(row.predicted == label for row in held_out) >= 0.9


def test_training_learns_conjunction_and_is_partition_invariant(spark, tmp_path):
    # Only texts that are both short and uppercase are labeled low quality.
    texts = [generate_text(n, 10 if n % 2 else 100) for n in range(200)]
    docs = docs_from_texts(
        spark, [text.upper() if n % 4 > 1 else text for n, text in enumerate(texts)]
    )
    labels = create_local_df(
        spark, [(n, int(n % 4 != 3)) for n in range(160)], LABELS_SCHEMA
    )
    model = train_quality_model(docs, labels, search=FAST_RULE_SEARCH)
    high_quality_ids = {
        row.doc_id for row in filter_high_quality(docs, model).collect()
    }
    assert len(high_quality_ids ^ {n for n in range(200) if n % 4 != 3}) <= 2
    assert " and " in model.describe()[0]

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            train_quality_model(docs.repartition(5), labels, search=FAST_RULE_SEARCH)
            == model
        )
    model.save(spark, str(tmp_path / "model.json"))
    assert RuleEnsemble.load(spark, str(tmp_path / "model.json")) == model


def test_clean_text_statistics_are_length_invariant(spark):
    docs = docs_from_texts(spark, [generate_text(1, 400), generate_text(2, 40_000)])
    short_row, long_row = docs.select(
        quality_classifier.text_statistics(col("text"))
    ).collect()
    assert short_row[0][1:] == pytest.approx(long_row[0][1:], rel=0.05, abs=0.02)


def test_training_sample_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_rule_ensemble", lambda df, _: df.count()
    )
    docs = docs_from_texts(spark, [generate_text(n, 5) for n in range(300)])
    assert (
        train_quality_model(docs, docs.withColumn("quality", lit(1)), max_examples=40)
        == 40
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, 1), (0, 1), (1, 1), (1, None), (None, 0), (1, 7), (99, 0)], 0.75),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = docs_from_texts(spark, ["some words", None])
    model = train_quality_model(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )


def test_edge_case_tables(awkward):
    model = RuleEnsemble(-2.0, {(Condition("words", True, 1.0),): 4.0})
    scored = score_quality(awkward.docs, model).collect()
    expected = [
        (doc_id, 0.12 if doc_id in (1, 2, 3, 4) else 0.88)
        for doc_id, *_ in awkward.rows
    ]
    assert Counter((row.doc_id, round(row.score, 2)) for row in scored) == Counter(
        expected
    )
    high_quality_rows = [
        row for row in awkward.docs.collect() if row.doc_id not in (1, 2, 3, 4)
    ]
    assert Counter(filter_high_quality(awkward.docs, model).collect()) == Counter(
        high_quality_rows
    )
