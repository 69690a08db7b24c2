"""Tests that check report queries on small synthetic tables against hand-computed results."""

import pytest

from reelgrove.queries import ingest, pages, recommendations
from tests.comparing import rows_of
from tests.odd_tables import write_tables


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: rows_of(query(spark, write_tables(tmp_path, tables)))


def make_rating_rows(*rows: tuple) -> list[tuple]:
    """Build rating log rows from (user_id, movie_id, rating) tuples."""
    return [(line_id, *row, None) for line_id, row in enumerate(rows)]


def make_page_rows(*rows: tuple) -> list[tuple]:
    """Build page rows from tuples of a first measure and an optional label."""
    return [
        (line_id, "u", "1", "{}", "news", first_measure, *["0"] * 21, *label)
        for line_id, (first_measure, *label) in enumerate(rows)
    ]


# The root splits on the first measure (f0) at 1, and its right child splits on f0 at 2.
TREE_NODES = [
    (1, 1, False, "f0", 1.0, 0, 0.5),
    (1, 2, True, "", 0.0, 0, 0.25),
    (1, 3, False, "f0", 2.0, 1, 0.5),
    (1, 6, True, "", 0.0, 1, 0.75),
    (1, 7, False, "category=food", 0.5, 0, 0.5),
    (1, 14, True, "", 0.0, 0, 0.25),
    (1, 15, True, "", 0.0, 1, 1.0),
]


def test_ranking_quality(report):
    # Movie m has rank m. Movie 1 is also rated after the holdout rows, so it is excluded and
    # the other movies move up one rank.
    holdout = [(1, 1, 5.0), (1, 3, 4.0), (1, 11, 5.0), (1, 12, 5.0), *[(1, 2, 3.5)] * 6]
    actual = report(
        recommendations.holdout_ranking_quality,
        ratings=make_rating_rows(*holdout, (1, 1, 1.0), (2, 1, 1.0)),
        user_factors=[(user, [1.0] * 10) for user in (1, 2)],
        movie_factors=[(movie, [20.0 - movie] * 10) for movie in range(1, 14)],
    )
    assert actual == [(1, 3, 2, 2 / 3, 2)]


def test_predictions_join_to_every_rating_with_same_user_and_movie(spark, tmp_path):
    tables = {
        "ratings": make_rating_rows(
            (1, 11, 5.0), (1, 11, 2.0), (1, 1, 4.0), (2, 11, 3.0)
        ),
        "user_factors": [(1, [0.5] * 10)],
        "movie_factors": [(movie, [float(movie)] * 10) for movie in range(1, 12)],
    }
    joined_df = recommendations.join_predictions(spark, write_tables(tmp_path, tables))
    actual = rows_of(joined_df.select("line_id", "rating", "prediction"))
    assert actual == [(0, 5.0, 55.0), (1, 2.0, 55.0)]


def test_similar_movies(report):
    vectors = {1: [3.0, 4.0], 2: [3.0, 4.0], 3: [1.0, 0.0], 4: [0.0, 0.0]}
    actual = report(
        recommendations.similar_movies,
        movie_factors=list(vectors.items()),
        movies=[(n, n, f"Film {n}") for n in vectors],
        ratings=make_rating_rows(
            (7, 1, 3.0), (7, 1, 3.0), (7, 3, 3.0), (8, 1, 3.0), (8, 2, None)
        ),
    )
    assert [(*row[:3], round(row[4], 9), row[5]) for row in actual] == [
        (1, 1, 2, 1.0, 0),
        (1, 2, 3, 0.6, 1),
        (2, 1, 1, 1.0, 0),
        (2, 2, 3, 0.6, 0),
        (3, 1, 1, 0.6, 1),
        (3, 2, 2, 0.6, 0),
    ]


def test_roc_curve_merges_leaves_with_equal_scores(report):
    labeled = make_page_rows(
        ("?", "0"), ("1", "1"), ("2", "1"), ("2", "0"), ("3", "0"), ("x", "1")
    )
    actual = report(pages.tree_roc_curve, tree_nodes=TREE_NODES, labeled_pages=labeled)
    assert actual == [(0.75, 1, 1, 1 / 2, 1 / 3), (0.25, 2, 3, 1.0, 1.0)]


def test_feature_importance(report):
    labeled = make_page_rows(("1", "0"), ("2", "1"), ("2", "1"), ("3", "0"))
    actual = report(
        pages.tree_feature_importance, tree_nodes=TREE_NODES, labeled_pages=labeled
    )
    assert actual == [
        ("category=food", 1, 1, 0.0, 0.0),
        ("f0", 2, 4, pytest.approx(4.0), 1.0),
    ]


def test_page_feature_profile(report):
    unlabeled = make_page_rows(('"2"',), (" 4 ",), ("?",), ("n/a",), (None,))
    actual = report(pages.page_feature_profile, unlabeled_pages=unlabeled)
    assert len(actual) == 44
    assert ("unlabeled_pages", "f0", 2, 1, 2, 2.0, 4.0, 3.0, 2.0) in actual
    assert ("labeled_pages", "f0", 0, 0, 0, None, None, None, None) in actual


def test_page_validation_counts_only_first_error_per_line(report):
    def make_line(category: str, measure: str, *label: str) -> str:
        return "\t".join(["u", "1", "{}", category, *[measure] * 22, *label])

    lines_by_file = {
        "labeled-a": [
            "header",
            make_line("a", "1", "1"),
            make_line("b", "x", "2"),
            make_line("b", "1", "2"),
            "",
        ],
        "labeled-b": [make_line("c", "1", "1")],
        "new": [
            "header",
            make_line('"a"', "?"),
            make_line("b", "1"),
            make_line("c", "1"),
            make_line("a", "1", "1"),
        ],
    }
    rows = [
        (file_name, line)
        for file_name in lines_by_file
        for line in lines_by_file[file_name]
    ]
    actual = report(
        ingest.validate_page_files, page_lines=[(n, *row) for n, row in enumerate(rows)]
    )
    assert actual == [
        ("labeled-a", 4, 1, 1, 1, 0, 1),
        ("labeled-b", 0, 0, 0, 0, 0, 0),
        ("new", 4, 1, 0, 0, 2, 1),
    ]
