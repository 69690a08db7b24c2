"""Tests for repeated passage removal (exact substring deduplication)."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgrove.llm import queries
from reelgrove.llm.repeated_passages import remove_repeated_passages
from reelgrove.llm.suffixes import find_anchor_runs, find_repeated_suffixes
from tests.helpers import read_records
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import docs_from_texts, generate_text


def outcome(row) -> tuple:
    return [tuple(span) for span in row.removed], bytes(row.kept)


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [row["text"] for row in read_records(data_dir, "documents")]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for text, (spans, deduped) in zip(texts, remove_duplicate_spans(texts, 200))
    ]
    actual = sorted(queries.repeated_passages(spark, data_dir).collect())
    assert [tuple(row)[1:] for row in actual] == expected


def test_window_boundary_conditions(spark):
    first, second, third = (
        generate_text(seed, 90).replace("ü", "u") for seed in range(3)
    )
    texts = [
        *(f"{delimiter}{first[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{second[:199]}{delimiter}" for delimiter in "34"),
        third[:150],
        third[150:300],
        third[:300],
        "a" * 200,
        "b" * 201,
        "é" + first[200:400] + "é",
        "©" + first[200:400] + "è",
    ]
    actual = list(
        map(
            outcome,
            sorted(remove_repeated_passages(docs_from_texts(spark, texts)).collect()),
        )
    )
    assert actual == remove_duplicate_spans(texts, 200)
    removed = [spans for spans, _ in actual]
    assert removed == [*[[(1, 201)]] * 2, *[[]] * 6, [(0, 201)], *[[(1, 203)]] * 2]


@pytest.mark.parametrize("window", [21, 200])
def test_finds_all_duplicates_in_skewed_buckets(spark, window, nothing_fits):
    rng = random.Random(window)
    shared_text = generate_text(1, 200)

    def generate_noise(length: int) -> str:
        return "".join(rng.choices("ab", k=length))

    texts = [
        generate_noise(30) + shared_text[: window - 9] + generate_noise(30)
        for _ in range(25)
    ]
    texts += [shared_text[-window - 20 :]] * 12 + ["xy" * (window // 2 + 9)]
    result = remove_repeated_passages(
        docs_from_texts(spark, texts), window, runs_per_hand=8
    )
    assert list(map(outcome, sorted(result.collect()))) == remove_duplicate_spans(
        texts, window
    )


def test_periodic_texts(spark):
    texts = [
        f"<{(unit * 420)[:420]}>"
        for unit in ("a", "bc", "defghij", generate_text(1, 20))
    ]
    texts += ["xyz" * 67, "xyz" * 90 + "!" + "xyz" * 66, ("q" * 90 + "r") * 5]
    docs = docs_from_texts(spark, [*texts, "ha " * 10**6 + "!"])
    actual = sorted(remove_repeated_passages(docs).collect())
    assert list(map(outcome, actual)) == [
        *remove_duplicate_spans(texts, 200),
        ([(0, 3 * 10**6)], b"!"),
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=5), st.integers(8, 50))
def test_anchor_runs_cover_each_window_once_and_suffix_sort_finds_duplicates(
    texts, window
):
    corpus = "".join(texts).encode()
    data = np.frombuffer(corpus, np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    starts = [
        pos
        for low, high in zip(bounds, bounds[1:])
        for pos in range(low, high - window + 1)
    ]
    covered, anchors = [], {}
    for start, n_windows, anchor_offset, anchor in zip(
        *find_anchor_runs(data, bounds, window)
    ):
        for i in range(n_windows):
            covered.append(start + i)
            content = corpus[start + i :][:window]
            assert anchors.setdefault(content, (anchor, anchor_offset - i)) == (
                anchor,
                anchor_offset - i,
            )
    assert covered == starts

    if starts:
        counts = Counter(corpus[pos : pos + window] for pos in starts)
        actual = find_repeated_suffixes(
            data, np.array(starts), np.zeros(len(starts)), window
        )
        expected = [
            i for i, pos in enumerate(starts) if counts[corpus[pos : pos + window]] > 1
        ]
        assert sorted(actual) == expected


def test_edge_case_tables(awkward):
    expected = remove_duplicate_spans([text for _, text, _ in awkward.rows], 200)
    expected = [(row[0], result) for row, result in zip(awkward.rows, expected)]
    actual = [
        (row.doc_id, outcome(row))
        for row in remove_repeated_passages(awkward.docs).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
