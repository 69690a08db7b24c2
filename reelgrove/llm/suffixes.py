"""Task-local suffix operations: anchor (minimizer) selection and radix sorting."""

from typing import NamedTuple

import numpy as np

from reelgrove.llm.batches import group_start_mask

DIGIT_BYTES = 8

_MAX_ANCHOR_BYTES = 64
# Windows scanned per batch, sized so that the working set fits in the CPU cache.
_SCAN_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor, at byte offset ``lead`` in the first window."""

    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray
    anchor_hash: np.ndarray


def count_anchor_positions(window: int) -> int:
    """Return the number of possible anchor positions in a window."""
    return window - _anchor_bytes(window) + 1


def find_anchor_runs(data: np.ndarray, text_offsets: np.ndarray, window: int) -> Runs:
    """Group all windows of the texts delimited by ``text_offsets`` into runs that share an anchor.

    A window's anchor is its minimizer: the fixed-length substring with the lowest hash, leftmost on
    ties. It depends only on the window's content, so identical windows have the same anchor at the
    same offset. Adjacent windows usually share an anchor.
    """
    n_positions = count_anchor_positions(window)
    # Force a run boundary at the start of each text and after its last window.
    window_start_limits = np.maximum(text_offsets[1:] - window + 1, text_offsets[:-1])
    boundaries = np.union1d(text_offsets[:-1], window_start_limits)
    run_batches = [np.empty((3, 0), dtype=np.int64)]
    prev_anchor = -1
    for batch_start in range(0, len(data) - window + 1, _SCAN_WINDOWS):
        hashes = _substring_hashes(
            data[batch_start : batch_start + _SCAN_WINDOWS + window - 1], window
        )
        anchors = _sliding_argmin(hashes, n_positions)
        is_run_start = group_start_mask(anchors)
        is_run_start[0] = batch_start + anchors[0] != prev_anchor
        low, high = np.searchsorted(
            boundaries, [batch_start, batch_start + len(anchors)]
        )
        is_run_start[boundaries[low:high] - batch_start] = True
        indices = np.flatnonzero(is_run_start)
        prev_anchor = batch_start + anchors[-1]
        run_batches.append(
            np.stack(
                [
                    batch_start + indices,
                    anchors[indices] - indices,
                    hashes[anchors[indices]].view(np.int64),
                ]
            )
        )
    starts, anchor_offsets, anchor_hashes = np.concatenate(run_batches, axis=1)
    n_windows = np.diff(starts, append=len(data) - window + 1)
    within_text = (
        starts < window_start_limits[np.searchsorted(text_offsets, starts, "right") - 1]
    )
    return Runs(
        *(
            column[within_text]
            for column in (starts, n_windows, anchor_offsets, anchor_hashes)
        )
    )


def drop_consecutive_duplicate_runs(
    data: np.ndarray, runs: Runs, window: int
) -> tuple[Runs, np.ndarray]:
    """Drop each run that is byte-identical to the preceding run, as in "ha ha ha ha".

    Periodic text would otherwise produce a run every few bytes. Also returns the number of windows
    each remaining run covers, including those of its dropped duplicates.
    """
    is_adjacent = np.diff(runs.start, prepend=0) == runs.n_windows
    duplicate_indices = np.flatnonzero(
        is_adjacent & ~group_start_mask(runs.anchor_hash, runs.n_windows)
    )
    for offset in range(0, window + count_anchor_positions(window), DIGIT_BYTES):
        if not len(duplicate_indices):
            return runs, runs.n_windows
        period = runs.n_windows[duplicate_indices]
        positions = runs.start[duplicate_indices] + np.minimum(
            offset, period + window - 1 - DIGIT_BYTES
        )
        duplicate_indices = duplicate_indices[
            _radix_digits(data)[positions] == _radix_digits(data)[positions - period]
        ]
    keep_indices = np.delete(np.arange(len(runs.start)), duplicate_indices)
    return Runs(*(column[keep_indices] for column in runs)), np.add.reduceat(
        runs.n_windows, keep_indices
    )


def find_repeated_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of suffixes whose first ``depth`` bytes match another in the same group.

    ``groups`` must be sorted in ascending order. This is a most-significant-digit (MSD) radix sort
    limited to ``depth`` bytes: each pass sorts every group by the next digit, splits it where the
    digit changes and discards singleton groups.
    """
    digits = _radix_digits(data)
    candidates = np.arange(len(starts))
    starts = starts.copy()
    is_group_start = group_start_mask(groups)
    for offset in range(0, depth, DIGIT_BYTES):
        digit = digits[min(offset, depth - DIGIT_BYTES) :][starts]
        is_split = group_start_mask(digit) & ~is_group_start
        if is_split.any():
            group_ids = np.cumsum(is_group_start)
            unsorted = np.flatnonzero(
                np.isin(group_ids, group_ids[is_split], kind="table")
            )
            order = unsorted[
                np.lexsort((digit[unsorted].byteswap(), group_ids[unsorted]))
            ]
            for column in (candidates, starts, digit):
                column[unsorted] = column[order]
            is_group_start |= group_start_mask(digit)
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        if not has_match.all():
            candidates = candidates[has_match]
            starts = starts[has_match]
            is_group_start = is_group_start[has_match]
    return candidates


def _anchor_bytes(window: int) -> int:
    """Return the anchor length, a power of two near a third of the window size.

    Longer anchors repeat less often but produce shorter runs.
    """
    return min(_MAX_ANCHOR_BYTES, max(DIGIT_BYTES, 1 << (window // 3).bit_length() - 1))


def _radix_digits(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy uint64 view of the eight bytes starting at each position."""
    return np.ndarray(len(data) - DIGIT_BYTES + 1, "<u8", data, strides=(1,))


def _substring_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Hash the anchor-sized substring at each position by combining the hashes of its halves."""
    hashes = _radix_digits(data) * _ODD_MULTIPLIER
    width = DIGIT_BYTES
    while width < _anchor_bytes(window):
        mixed = hashes[:-width] >> np.uint64(29)
        mixed ^= hashes[:-width]
        mixed *= _ODD_MULTIPLIER
        mixed += hashes[width:]
        hashes, width = mixed, 2 * width
    return hashes


def _sliding_argmin(hashes: np.ndarray, n_positions: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``n_positions`` hashes.

    Only the upper 32 bits of each hash are compared.
    """
    packed_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < n_positions:
        step = min(width, n_positions - width)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        width = width + step
    return (packed_keys & _POSITION_MASK).view(np.int64)
