"""Exact dot-product ranking between a block of targets and a block of candidates.

Both blocks are Arrow tables with ``id`` and ``features``. Targets may also have ``excluded``, a
list of ids from the candidate block to skip.

Candidates are scanned in descending order of norm. A score cannot exceed the product of the two
norms, so a target is pruned once no remaining candidate can change its result (Teflioudi et al.,
2015). A matrix product then finds the few pairs that can. BLAS may sum in any order, so those pairs
are rescored from left to right, as in Spark. Identical vectors therefore tie exactly in any block.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgrove.functions.arrow import to_matrix

TARGETS_PER_STEP = 512
CANDIDATES_PER_STEP = 512
RELATIVE_TOLERANCE = 1e-12


class _Candidates(NamedTuple):
    """Candidates sorted by descending norm (``lengths``). ``by_id`` is the argsort of ``ids``."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    by_id: np.ndarray


def best_matches(targets: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each target's top ``k`` candidates by descending score, breaking ties by lower id."""
    max_copies = len(candidates) if "excluded" in targets.column_names else k
    by_norm = _sort_by_norm_desc(candidates, max_copies)
    batches = targets.to_batches(TARGETS_PER_STEP)
    return pa.concat_tables(_select_top_k(batch, by_norm, k) for batch in batches)


def count_better(targets: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count the candidates that outrank each target's ``candidate_id``, given its ``score``."""
    by_norm = _sort_by_norm_desc(candidates, len(candidates))
    counts = [
        _count_better_candidates(batch, by_norm)
        for batch in targets.to_batches(TARGETS_PER_STEP)
    ]
    return targets.select(["id", "candidate_id"]).append_column("n_better", counts)


def _select_top_k(targets: pa.RecordBatch, candidates: _Candidates, k: int) -> pa.Table:
    """Select the top ``k`` candidates for one batch of targets.

    Running results are stored in coordinate format: ``rows`` indexes the targets, ``cols`` indexes
    the candidates and ``scores`` holds the score of each pair.
    """
    min_scores = np.full(len(targets), -np.inf)
    rows, cols, ranks = np.empty((3, 0), dtype=np.intp)
    scores = np.empty(0)
    for start, active, approx, tol in _iter_approx_scores(
        targets, candidates, min_scores
    ):
        threshold = min_scores[active]
        if start == 0 and approx.shape[1] > k:
            threshold = np.partition(approx, -k, axis=1)[:, -k]
        hits = _nonzero_indices(
            approx >= np.maximum(threshold - tol, np.finfo(float).min)[:, None]
        )
        new_rows = active[hits[0]]
        new_cols = start + hits[1]
        rows = np.append(rows, new_rows)
        cols = np.append(cols, new_cols)
        scores = np.append(
            scores, _exact_scores(targets, new_rows, candidates, new_cols)
        )

        order = np.lexsort((candidates.ids[cols], -scores, rows))
        ranks = 1 + np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k_idx = order[ranks <= k]
        ranks = ranks[ranks <= k]
        rows = rows[top_k_idx]
        cols = cols[top_k_idx]
        scores = scores[top_k_idx]
        min_scores[rows[ranks == k]] = scores[ranks == k]
    arrays = [
        targets["id"].take(rows),
        ranks.astype(np.int32),
        candidates.ids[cols],
        scores,
    ]
    return pa.table(arrays, ["id", "rank", "candidate_id", "score"])


def _count_better_candidates(
    targets: pa.RecordBatch, candidates: _Candidates
) -> np.ndarray:
    ref_ids = np.asarray(targets["candidate_id"])
    ref_scores = np.asarray(targets["score"])
    n_better = np.zeros(len(targets), dtype=np.int64)
    for start, active, approx, tol in _iter_approx_scores(
        targets, candidates, ref_scores
    ):
        is_higher = approx > (ref_scores[active] + tol)[:, None]
        n_better[active] += np.count_nonzero(is_higher, axis=1)

        near_ties = _nonzero_indices(
            (approx >= (ref_scores[active] - tol)[:, None]) & ~is_higher
        )
        rows = active[near_ties[0]]
        cols = start + near_ties[1]
        score_diff = _exact_scores(targets, rows, candidates, cols) - ref_scores[rows]
        outranks = (score_diff > 0) | (
            (score_diff == 0) & (candidates.ids[cols] < ref_ids[rows])
        )
        n_better += np.bincount(rows[outranks], minlength=len(targets))
    return n_better


def _sort_by_norm_desc(candidates: pa.Table, max_copies: int) -> _Candidates:
    """Sort by descending norm, keeping the ``max_copies`` lowest ids among duplicate vectors."""
    ids = np.asarray(candidates["id"])
    vectors = to_matrix(candidates["features"])
    norms = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, vectors[:, 0], -norms))
    positions = np.arange(len(order))
    is_group_start = np.append(True, np.diff(vectors[order], axis=0).any(axis=1))
    order = order[
        positions - np.maximum.accumulate(positions * is_group_start) < max_copies
    ]
    return _Candidates(ids[order], vectors[order], norms[order], np.argsort(ids[order]))


def _iter_approx_scores(
    targets: pa.RecordBatch, candidates: _Candidates, min_scores: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Score each candidate batch against the targets whose ``min_scores`` it could still reach.

    Yields the batch offset, the active target indices, the scores (-inf where excluded) and a bound
    on their rounding error. The caller may increase ``min_scores`` in place between batches.
    """
    queries = to_matrix(targets["features"])
    query_norms = np.linalg.norm(queries, axis=1)
    tol = RELATIVE_TOLERANCE * query_norms * candidates.lengths[0]
    rows, cols = _excluded_pairs(targets, candidates)
    for start in range(0, len(candidates.ids), CANDIDATES_PER_STEP):
        stop = start + CANDIDATES_PER_STEP
        is_active = query_norms * candidates.lengths[start] + tol >= min_scores
        if not is_active.any():
            return
        scores = queries[is_active] @ candidates.vectors[start:stop].T
        in_batch = (cols >= start) & (cols < stop) & is_active[rows]
        scores[(np.cumsum(is_active) - 1)[rows[in_batch]], cols[in_batch] - start] = (
            -np.inf
        )
        yield start, np.flatnonzero(is_active), scores, tol[is_active]


def _excluded_pairs(targets: pa.RecordBatch, candidates: _Candidates) -> np.ndarray:
    if "excluded" not in targets.column_names:
        return np.empty((2, 0), dtype=np.intp)
    sizes = np.asarray(pc.list_value_length(targets["excluded"]).fill_null(0))
    ids = np.asarray(pc.list_flatten(targets["excluded"]))
    cols = candidates.by_id[
        np.searchsorted(candidates.ids, ids, sorter=candidates.by_id)
    ]
    return np.stack([np.repeat(np.arange(len(sizes)), sizes), cols])


def _exact_scores(
    targets: pa.RecordBatch, rows: np.ndarray, candidates: _Candidates, cols: np.ndarray
) -> np.ndarray:
    dimensions = zip(to_matrix(targets["features"]).T, candidates.vectors.T)
    return sum(target[rows] * candidate[cols] for target, candidate in dimensions)


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, but many times faster on a sparse 2D mask."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
