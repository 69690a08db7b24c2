"""Brute-force reference implementations of the recommender algorithms, without Spark."""

import math
from collections import defaultdict

import numpy as np

from tests.helpers import read_records


def is_usable(row: dict) -> bool:
    values = row["user_id"], row["movie_id"], row["rating"]
    return None not in values and math.isfinite(row["rating"])


def read_valid_ratings(data_dir: str) -> list[dict]:
    return list(filter(is_usable, read_records(data_dir, "ratings")))


def vectors(rows, id_col: str) -> dict[int, np.ndarray]:
    return {row[id_col]: np.array(row["features"], dtype=float) for row in rows}


def solve_ridge_factors(
    ratings: list[dict], id_col: str, fixed_factors: dict, reg: float = 0.1
) -> dict:
    """Solve a ridge regression against the fixed factors for each id in ``id_col``."""
    fixed_id_col = "movie_id" if id_col == "user_id" else "user_id"
    groups = defaultdict(list)
    for row in ratings:
        if row[fixed_id_col] in fixed_factors:
            groups[row[id_col]].append(
                (fixed_factors[row[fixed_id_col]], row["rating"])
            )
    factors = {}
    for id_, group in groups.items():
        design, target = map(np.array, zip(*group))
        ridge = reg * len(group) * np.eye(design.shape[1])
        factors[id_] = np.linalg.solve(design.T @ design + ridge, design.T @ target)
    return factors


def iterate_als(ratings: list[dict], movie_factors: dict, reg: float = 0.1):
    """Yield the user factors, movie factors, RMSE and loss after each ALS iteration."""
    ratings = [row for row in ratings if row["movie_id"] in movie_factors]
    while True:
        user_factors = solve_ridge_factors(ratings, "user_id", movie_factors, reg)
        movie_factors = movie_factors | solve_ridge_factors(
            ratings, "movie_id", user_factors, reg
        )
        user_matrix = np.array([user_factors[row["user_id"]] for row in ratings])
        movie_matrix = np.array([movie_factors[row["movie_id"]] for row in ratings])
        squared_errors = (
            (user_matrix * movie_matrix).sum(axis=1)
            - [row["rating"] for row in ratings]
        ) ** 2
        penalty = reg * (user_matrix**2 + movie_matrix**2).sum(axis=1)
        yield user_factors, movie_factors, math.sqrt(squared_errors.mean()), (
            squared_errors + penalty
        ).mean()


def rank_candidates(
    query_vector: np.ndarray, candidates: dict
) -> list[tuple[int, float]]:
    """Return all ``(id, score)`` pairs by descending score, breaking ties by ascending id."""
    scores = {
        id_: float(np.cumsum(query_vector * vector)[-1])
        for id_, vector in candidates.items()
    }
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))


def assert_vectors_close(actual: dict, expected: dict, tolerance: float = 1e-9) -> None:
    assert actual.keys() == expected.keys()
    for id_, vector in expected.items():
        distance = np.linalg.norm(actual[id_] - vector)
        assert distance <= tolerance * np.linalg.norm(vector) + 1e-15, id_
