"""Blockwise, pruned ranking against scoring every pair."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgrove.functions import matching, shortlists
from reelgrove.operators.recommender.ranking import get_top_candidates
from reelgrove.queries import recommendations as queries
from tests.brute_force import rank_candidates
from tests.comparing import rows_of, run_sql
from tests.helpers import spy_on

values = st.sampled_from([0.0, 1.0, -1.0, 0.1, 0.3, 1e-20, 7e10]) | st.floats(
    -4, 4, width=32
)
vector_lists = st.lists(
    st.lists(values, min_size=3, max_size=3), min_size=1, max_size=6
).flatmap(lambda distinct: st.lists(st.sampled_from(distinct), min_size=1, max_size=25))


def by_id(vectors) -> dict[int, np.ndarray]:
    return {
        (i * 7919) % 10_007 - 50: np.array(vector) for i, vector in enumerate(vectors)
    }


def exclude_ids(vectors: dict, ids: list[int]) -> dict:
    return {id_: vector for id_, vector in vectors.items() if id_ not in ids}


def to_arrow_block(vectors: dict) -> pa.Table:
    return pa.table({"id": list(vectors), "features": list(vectors.values())})


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    vector_lists,
    vector_lists,
    st.integers(1, 6),
    st.booleans(),
    st.randoms(use_true_random=False),
)
def test_block_kernels_equal_brute_force(targets, candidates, k, excluding, draw):
    targets, candidates = by_id(targets), by_id(candidates)
    excluded = {
        t: [c for c in list(candidates)[1:] if excluding and draw.random() < 0.5]
        for t in targets
    }
    block = to_arrow_block(targets)
    if excluding:
        lists = pa.array(
            [ids or None for ids in excluded.values()], pa.list_(pa.int64())
        )
        block = block.append_column("excluded", lists)
    complete = [
        (target, rank, *entry)
        for target, vector in targets.items()
        for rank, entry in enumerate(
            rank_candidates(vector, exclude_ids(candidates, excluded[target])), 1
        )
    ]
    named = [row for row in complete if row[2] == next(iter(candidates))]
    naming = block.append_column("candidate_id", [[row[2] for row in named]])
    naming = naming.append_column("score", [[row[3] for row in named]])

    with patch.multiple(matching, TARGETS_PER_STEP=4, CANDIDATES_PER_STEP=4):
        best = matching.best_matches(block, to_arrow_block(candidates), k)
        counts = matching.count_better(naming, to_arrow_block(candidates))
    assert rows_of(best) == sorted(row for row in complete if row[1] <= k)
    assert counts["n_better"].to_pylist() == [row[1] - 1 for row in named]


@pytest.mark.parametrize("few_targets", [False, True])
def test_every_route_gives_the_brute_force_lists(spark, either_route, few_targets):
    draw = np.random.default_rng(0)
    targets = by_id([*draw.normal(size=(30, 4)), np.zeros(4)])
    candidates = by_id([*draw.normal(size=(60, 4)), *[np.full(4, 1.1)] * 30])
    frames = (
        spark.createDataFrame(to_arrow_block(side)).repartition(3)
        for side in (targets, candidates)
    )
    assert rows_of(
        get_top_candidates(*frames, length=4, k=5, few_targets=few_targets)
    ) == sorted(
        (target, rank, *entry)
        for target, vector in targets.items()
        for rank, entry in enumerate(rank_candidates(vector, candidates)[:5], 1)
    )


@pytest.mark.parametrize(
    "shape", ["varied lengths", "equal lengths", "longest point away"]
)
def test_a_shortlist_keeps_its_recall_on_any_data(monkeypatch, shape):
    draw = np.random.default_rng(1)
    targets = draw.normal(1, 0.5, size=(600, 4))
    candidates = draw.normal(1, 0.5, size=(3000, 4))
    if shape == "equal lengths":
        candidates /= np.linalg.norm(candidates, axis=1, keepdims=True)
    if shape == "longest point away":
        candidates[:1000] *= -9
    blocks = to_arrow_block(by_id(targets)), to_arrow_block(by_id(candidates))
    monkeypatch.setattr(shortlists, "PAIRS_PER_CONE", 10_000)
    scored = spy_on(monkeypatch, shortlists, "best_matches")
    found = rows_of(shortlists.likely_matches(*blocks, k=10, recall=0.9))
    exact = rows_of(matching.best_matches(*blocks, k=10))
    assert len(found) == 6000 and len(set(found) & set(exact)) >= 5400
    assert max(len(shortlist) for _, shortlist, _ in scored[1:]) < 600


@pytest.mark.parametrize("tables", ["supplied_dir", "odd_dir", "empty_dir"])
def test_approximate_lists_are_mostly_the_exact_ones(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    found = rows_of(queries.approx_top_users_per_movie(spark, data_dir))
    exact = rows_of(run_sql(data_dir, queries.TOP_USERS_SQL).drop_columns("title"))
    assert [row[:2] for row in found] == [row[:2] for row in exact]
    assert len(set(found) & set(exact)) >= 0.95 * len(exact)
