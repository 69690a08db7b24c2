"""Helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    differs = np.ones(len(columns[0]), dtype=bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``counts[i]`` numbers from ``starts[i]`` on, for one i after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive rows whose sizes exceed the budget by less than the size of the last."""
    firsts = np.flatnonzero(
        group_start_mask((np.cumsum(sizes) - sizes) // budget)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(sizes)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without nulls, and where each value starts, followed by the end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by ``keys`` so that none divides a group.

    Each comes with its rows' group numbers. Unlike ``applyInArrow``, this hands over thousands of
    small groups at a time. The caller must bound the size of a group.
    """
    held = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*held, batch])
        groups = (
            np.cumsum(group_start_mask(*(np.asarray(batch[key]) for key in keys))) - 1
        )
        last = int(np.searchsorted(groups, groups[-1]))
        held = [batch.slice(last)]
        if last:
            yield batch.slice(0, last), groups[:last]
    for batch in held:
        yield batch, np.zeros(len(batch), dtype=np.int64)
