"""Tests for SimHash fingerprints, Hamming distance search, and near-duplicate grouping."""

import random
import re
from collections import Counter

import pytest

from reelgrove.llm import queries
from reelgrove.llm.components import EDGE_SCHEMA, connected_components
from reelgrove.llm.hamming import find_hamming_edges
from reelgrove.llm.simhash import drop_near_duplicates, near_duplicate_groups
from reelgrove.sources.scratch import materialize
from reelgrove.sources.tables import create_local_df
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import docs_from_texts


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    """Return the document ID, unsigned fingerprint and component ID for each row."""
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text, *_ in rows]
    roots = brute_force.hamming_components(
        [fingerprint for _, fingerprint in fingerprints]
    )
    non_null_pairs = sorted(
        (pair for pair in fingerprints if pair[0] is not None), reverse=True
    )
    component_ids = {
        roots[fingerprint]: doc_id for doc_id, fingerprint in non_null_pairs
    }
    return [
        (doc_id, fingerprint, component_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


def generate_fingerprints(max_distance: int) -> list[int]:
    """Generate fingerprints by random walks that flip about ``max_distance`` bits per step.

    Some walks are restricted to one segment of the bits.
    """
    rng = random.Random(max_distance)
    fingerprints = set()
    for bit_positions in (
        range(64),
        range(32),
        range(48, 64),
        range(24, 40),
        range(0, 64, 5),
    ):
        value = rng.getrandbits(64)
        for _ in range(60):
            n_flips = rng.choice([max_distance, max_distance + 1, 7])
            value ^= sum(1 << bit for bit in rng.sample(bit_positions, n_flips))
            fingerprints.add(value - 2**63)
    return sorted(fingerprints)


def test_query_matches_brute_force(spark, supplied_dir, supplied_texts):
    expected = compute_expected_groups(list(supplied_texts.items()))
    actual = sorted(
        map(tuple, queries.simhash_components(spark, supplied_dir).collect())
    )
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"), [(3, 1024), (3, 2), (1, 2), (4, 20)]
)
def test_edges_yield_same_components_as_all_pairs_search(
    spark, max_distance, crowded_bucket
):
    fingerprints = generate_fingerprints(max_distance)
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = find_hamming_edges(fingerprints_df, max_distance, crowded_bucket).collect()
    expected = brute_force.hamming_components(fingerprints, max_distance)
    assert brute_force.components(fingerprints, edges) == expected
    assert 10 < len(set(expected.values())) < len(fingerprints) - 10


def test_dense_cluster_produces_few_edges(spark):
    cluster = create_local_df(spark, zip(range(1024)), "fingerprint bigint")
    edges = find_hamming_edges(cluster, 3).collect()
    assert set(brute_force.components(range(1024), edges).values()) == {0}
    assert len(edges) < 10 * 1024


def test_components_of_chains_and_stars_without_broadcasts(spark, nothing_fits):
    chain = random.Random(3).sample(range(40), 40)
    pairs = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in range(60, 160) if leaf != 100),
    ]
    edges = create_local_df(
        spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(61, 160), 60)
    assert dict(connected_components(edges).collect()) == expected


def test_texts_are_shuffled_only_once(spark, nothing_fits):
    docs = materialize(
        docs_from_texts(spark, ["one text", "another text"]), "documents"
    )
    plan = get_physical_plan(drop_near_duplicates(docs))
    # Expect two shuffles on the document key: one for the texts and one for the retained keys.
    assert len(re.findall(r"Exchange hashpartitioning\((cast\()?key#", plan)) == 2


def test_edge_case_tables(awkward):
    actual = near_duplicate_groups(awkward.docs).collect()
    unsigned = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert Counter(unsigned) == Counter(compute_expected_groups(awkward.rows))

    deduped = drop_near_duplicates(awkward.docs).collect()
    assert set(deduped) <= set(awkward.docs.collect())
    expected_ids = [1, 4, 5, 6, 7, 7, None, None, -(2**63)] if awkward.rows else []
    assert Counter(row.doc_id for row in deduped) == Counter(expected_ids)
