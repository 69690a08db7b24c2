"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
import pytest

from reelgrove.llm.queries import read_documents
from reelgrove.sources.scratch import materialize
from reelgrove.sources.tables import create_local_df
from tests.llm import brute_force


@pytest.fixture(scope="module")
def results(spark, supplied_dir) -> list[list]:
    """Return the sorted input rows, followed by the sorted output rows of each stage."""
    tables = [read_documents(spark, supplied_dir)]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], supplied_dir), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    return [sorted(table.collect()) for table in tables]


def test_filter_drops_low_quality_and_keeps_clean_documents(results, supplied_quality):
    assert set(results[1]) < set(results[0])
    before, after = (
        Counter(supplied_quality.get(r.doc_id) for r in rows) for rows in results[:2]
    )
    assert after[0] <= 0.05 * before[0] and after[1] >= 0.99 * before[1]


def test_deduplication_keeps_first_document_per_cluster(results):
    fingerprints = {row: brute_force.simhash(row.text) for row in results[1]}
    cluster_ids = brute_force.hamming_components(list(fingerprints.values()))
    first_by_cluster = {
        cluster_ids[fingerprints[row]]: row for row in reversed(results[1])
    }
    assert results[2] == sorted(first_by_cluster.values()) != results[1]


def test_redaction_removes_pii_and_preserves_other_texts(results):
    for before, after in zip(results[2], results[3], strict=True):
        assert not brute_force.find_base_spans(after.text, brute_force.PII_PATTERNS)
        assert after.n_chars == len(after.text)
        assert after == before or any(character.isdigit() for character in before.text)
    assert results[2] != results[3]


def test_mixing_upsamples_and_downsamples_documents(results):
    copies = Counter(results[4])
    assert set(copies) < set(results[3]) and 1 < max(copies.values()) <= 3


def test_every_copy_is_packed(results):
    first_chunk_counts = Counter(
        chunk.doc_id for chunk in results[5] if chunk.start == 0
    )
    assert first_chunk_counts == Counter(row.doc_id for row in results[4])


def test_handles_edge_case_tables(spark, awkward, tmp_path):
    awkward.docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = create_local_df(
        spark,
        [(doc_id, 1) for doc_id, *_ in awkward.rows],
        "doc_id bigint, quality int",
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids - {4, 6} == ({1, 5, 7, None, -(2**63)} if awkward.rows else set())
