"""Shared fixtures for the corpus operator tests."""

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from reelgrove.sources.scratch import materialize
from tests.helpers import read_records
from tests.llm.corpora import EDGE_CASE_ROWS, docs_from_rows, with_conflicting_columns


class Corpus(NamedTuple):
    rows: list[tuple]
    docs: DataFrame


@pytest.fixture(scope="session", params=["odd", "empty"])
def awkward(request, spark) -> Corpus:
    """Return an edge-case or empty corpus, each with extra columns to test name collisions."""
    rows = EDGE_CASE_ROWS if request.param == "odd" else []
    return Corpus(
        rows,
        materialize(with_conflicting_columns(docs_from_rows(spark, rows)), "awkward"),
    )


@pytest.fixture(scope="session")
def supplied_texts(supplied_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_records(supplied_dir, "documents")
    }


@pytest.fixture(scope="session")
def supplied_quality(supplied_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"] for row in read_records(supplied_dir, "labels")
    }
