"""Approximate top-k matching between two blocks, pruning candidates by norm and direction.

Targets are clustered by direction, and a small pilot sample is ranked exactly. The pilot's top-k
matches calibrate two thresholds: one on a candidate's norm and one on its projection onto the
cluster centroid. Each cluster is then ranked against only the candidates that pass both. The
thresholds adapt to the data, so little is pruned when neither norm nor direction is informative.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgrove.functions.arrow import to_matrix
from reelgrove.functions.matching import best_matches

PILOT_SAMPLE_SIZE = 128
# Number of target-candidate pairs needed to amortize the fixed overhead of one cluster (cone).
PAIRS_PER_CONE = 8_000_000
KMEANS_ITERATIONS = 5


def likely_matches(
    targets: pa.Table, candidates: pa.Table, k: int, recall: float
) -> pa.Table:
    """Approximate ``best_matches``, with about ``recall`` of the matches at their correct rank.

    The returned scores are exact.
    """
    is_small = len(targets) <= 2 * PILOT_SAMPLE_SIZE or len(candidates) <= k
    if is_small or "excluded" in targets.column_names:
        return best_matches(targets, candidates, k)
    pilot_sample = targets.take(
        np.linspace(0, len(targets) - 1, PILOT_SAMPLE_SIZE).astype(int)
    )
    pilot_matches = best_matches(pilot_sample, candidates, k)
    vectors = to_matrix(candidates["features"])
    match_vectors = vectors[
        pc.index_in(pilot_matches["candidate_id"], candidates["id"])
    ]

    def estimate_threshold(values: np.ndarray) -> float:
        # A missed match shifts every match ranked below it. Each of the two thresholds gets a
        # quarter of the error budget; the rest is reserved for the pilot's sampling error.
        running_max = np.maximum.accumulate(
            values.reshape(PILOT_SAMPLE_SIZE, k), axis=1
        )
        return np.quantile(running_max, 1 - (1 - recall) / 4, method="higher")

    sq_norms = np.vecdot(vectors, vectors)
    min_sq_norm = -estimate_threshold(-np.vecdot(match_vectors, match_vectors))
    eligible_idx = _top_k_indices(
        sq_norms, max(k, np.count_nonzero(sq_norms >= min_sq_norm))
    )
    vectors, candidates = vectors[eligible_idx], candidates.take(eligible_idx)

    n_clusters = min(
        math.isqrt(len(targets)), len(targets) * len(vectors) // PAIRS_PER_CONE + 1
    )
    centroids, clusters = _spherical_kmeans(to_matrix(targets["features"]), n_clusters)
    match_clusters = clusters[pc.index_in(pilot_matches["id"], targets["id"])]
    rank_fractions = _estimate_rank_fractions(
        match_vectors, match_clusters, centroids, vectors
    )
    shortlist_size = max(
        k, math.ceil(len(vectors) * estimate_threshold(rank_fractions))
    )

    def rank_cluster(cluster: int) -> pa.Table:
        shortlist = candidates.take(
            _top_k_indices(vectors @ centroids[cluster], shortlist_size)
        )
        return best_matches(targets.filter(clusters == cluster), shortlist, k)

    return pa.concat_tables(map(rank_cluster, np.unique(clusters)))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(values, -k)[-k:]


def _spherical_kmeans(
    vectors: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the unit centroids and each vector's cluster index."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(
            np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
        )

    directions = normalize(vectors)
    centroids = directions[np.linspace(0, len(vectors) - 1, n_clusters).astype(int)]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, np.argmax(directions @ centroids.T, axis=1), directions)
        centroids = normalize(sums)
    return centroids, np.argmax(directions @ centroids.T, axis=1)


def _estimate_rank_fractions(
    matches: np.ndarray,
    clusters: np.ndarray,
    centroids: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Estimate the fraction of candidates that score at least as high as each match.

    Scores are projections onto the centroid of the match's cluster.
    """
    scores = centroids @ candidates[:: max(1, len(candidates) // 4096)].T
    return np.mean(
        scores[clusters] >= np.vecdot(matches, centroids[clusters])[:, None], axis=1
    )
