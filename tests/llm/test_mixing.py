"""Tests for mixing sources according to target weights."""

import math
from collections import Counter, defaultdict

import pytest

from reelgrove.llm import queries
from reelgrove.llm.mixing import Mixture, mix_sources, plan_mix
from reelgrove.session import session_settings
from tests.llm.brute_force import compute_mixture_targets, words
from tests.llm.corpora import docs_from_rows

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def assert_systematic_sampling(plan: list) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_mixture_targets(sizes).items():
        rows, epochs = by_source[source], target / max(sizes[source], 1)
        assert {(row.source_size, round(row.target, 6)) for row in rows} == {
            (sizes[source], round(target, 6))
        }
        assert {row.copies for row in rows} <= {math.floor(epochs), math.ceil(epochs)}
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(
            row.size * n for row, n in Counter(rows).items()
        )


def test_query_meets_every_target(spark, supplied_dir, supplied_texts):
    plan = queries.source_mix(spark, supplied_dir).collect()
    sizes = {doc_id: len(words(text)) for doc_id, text in supplied_texts.items()}
    assert {row.doc_id: row.size for row in plan} == sizes
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in plan)
    assert_systematic_sampling(plan)


def test_sampling_skewed_source_with_tied_sizes_is_independent_of_partitioning(spark):
    sources = ["hot"] * 6 + ["Z", "é", None]
    rows = [(n, "w " * (1 + n % 3), sources[n % 9]) for n in range(600)]
    docs = docs_from_rows(spark, [*rows, (600, "tiny", "a"), (601, "", "wordless")])
    plan = sorted(plan_mix(docs, Mixture((5, 2, 1))).collect())
    assert_systematic_sampling(plan)
    assert (plan[600].copies, plan[601].copies) == (3, 0)
    with session_settings(spark, MULTI_PARTITION_CONF):
        assert (
            sorted(plan_mix(docs.repartition(3), Mixture((5, 2, 1))).collect()) == plan
        )


def test_named_weights_and_scale(spark):
    docs = docs_from_rows(
        spark, [(n, "a b", ["x", "y", None][n % 3]) for n in range(300)]
    )
    mixed = mix_sources(docs, Mixture({"x": 4, None: 1}, scale=0.5)).collect()
    assert Counter(row.source for row in mixed) == {"x": 120, None: 30}
    with pytest.raises(ValueError):
        Mixture({"x": -1})


def test_handles_edge_case_tables(awkward):
    plan = plan_mix(awkward.docs, Mixture((5, 2, 1))).collect()
    assert len(plan) == len(awkward.rows)
    assert_systematic_sampling(plan)
    mixed = mix_sources(awkward.docs, Mixture((5, 2, 1))).collect()
    assert set(mixed) <= set(awkward.docs.collect())
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed) == expected_counts
