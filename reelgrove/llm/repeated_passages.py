"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first ``window`` bytes only, most significant digit first. Those that
still compare equal at that depth are exactly the repeated windows.

Partitioning suffixes by their leading bytes would shuffle one row per byte of the corpus. Instead,
the leading digit is the window's anchor (see :func:`~reelgrove.llm.suffixes.find_anchor_runs`),
which is shared by a run of consecutive suffixes:

1. Runs are bucketed by that digit and counted, without their bytes. Singleton buckets are dropped.
2. The remaining runs are joined to their bytes, and each bucket is sorted on them within a task.
3. Oversized buckets are salted into chunks (the ``hand`` column). The distinct runs of each chunk
   go to another pass, keyed on more of the bytes around the anchor, until no bucket is oversized.

Hashes are only used to colocate suffixes. Every repeat is verified by comparing the actual bytes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from reelgrove.llm.batches import (
    group_start_mask,
    expand_ranges,
    get_bytes_and_offsets,
    rebatch_by_group,
)
from reelgrove.llm.columns import (
    KEY_TYPE,
    expand_struct,
    document_key,
    eval_once,
    null_to_empty,
    named_struct,
)
from reelgrove.llm.spans import remove_byte_spans, merge_spans
from reelgrove.llm.suffixes import (
    DIGIT_BYTES,
    count_anchor_positions,
    find_anchor_runs,
    find_repeated_suffixes,
    drop_consecutive_duplicate_runs,
)
from reelgrove.operators.partitioning import lookup_join
from reelgrove.session import shuffle_cleanup_enabled
from reelgrove.sources.scratch import ScratchSlot, materialize

WINDOW_BYTES = 200
RUNS_PER_CHUNK = 128

# Each additional pass splits a bucket's leads (anchor offsets in a window) into this many ranges.
_LEAD_CLASSES = 12
# A null lead marks a resolved run: all its windows are known to repeat.
_RUN_SCHEMA = f"key {KEY_TYPE}, start int, n_windows int, lead int"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, runs_per_hand: int = RUNS_PER_CHUNK
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for every row.

    Texts are read in full as UTF-8. A byte is removed if it lies in a ``window``-byte substring
    that also occurs elsewhere in the input, including overlapping occurrences in the same text. All
    occurrences are removed, so no tie-breaking is needed and duplicate rows count as repeats of
    each other. Spans are maximal and use byte offsets, so they may split a multibyte character.
    Null or empty text has no bytes, null ids get no special handling, and empty input returns no
    rows.
    """
    if window < DIGIT_BYTES or runs_per_hand < 4:
        raise ValueError(
            f"A window has at least {DIGIT_BYTES} bytes, and a hand at least 4 runs."
        )
    data = null_to_empty("text").cast("binary")
    texts = docs.select(document_key("text").alias("key"), data.alias("data"))

    with shuffle_cleanup_enabled(docs.sparkSession):
        scratch = ScratchSlot(docs.sparkSession, "runs")
        find_runs = partial(_find_runs, window=window)
        runs = scratch.replace(
            texts.mapInArrow(find_runs, f"{_RUN_SCHEMA}, bucket bigint")
        )
        consecutive_repeats = materialize(
            runs.filter(isnull("lead")).drop("bucket"), "echoes"
        )
        candidates = scratch.replace(
            _collect_candidate_runs(runs.filter(isnotnull("lead")))
        )
        repeats = _find_repeated_runs(
            _with_run_bytes(candidates, texts, window), window, runs_per_hand
        )
    span = named_struct(
        start=col("start"), end=col("start") + col("n_windows") + (window - 1)
    )
    by_document = repeats.drop("data").union(consecutive_repeats).groupBy("key")
    spans = by_document.agg(sort_array(collect_set(span)).alias("spans"))

    def remove_spans(merged_spans: Column) -> Column:
        return named_struct(
            removed=merged_spans, kept=remove_byte_spans(col("data"), merged_spans)
        )

    return texts.join(spans, "key", "left").select(
        "key.doc_id",
        length("data").cast("bigint").alias("n_bytes"),
        expand_struct(eval_once(remove_spans, merge_spans(coalesce("spans", array())))),
    )


def _collect_candidate_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's ``runs`` in a shared ``bucket``, with the bucket size as ``count``."""
    run = struct("start", "n_windows", "lead", "bucket", "count")
    return (
        _filter_shared_buckets(runs).groupBy("key").agg(collect_set(run).alias("runs"))
    )


def _with_run_bytes(candidates: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return one row per candidate run, with the bytes covered by its windows as ``data``."""

    def attach_bytes(data: Column) -> Column:
        def slice_run(run: Column) -> Column:
            return substring(data, run["start"] + 1, run["n_windows"] + (window - 1))

        return transform("runs", lambda run: run.withField("data", slice_run(run)))

    # Two copies of an identical row are enough to mark all as repeats. The rest are not shuffled.
    copy_number = row_number().over(Window.partitionBy("key").orderBy("key"))
    first_two_copies = texts.withColumn("copy", copy_number).filter(col("copy") <= 2)
    joined = first_two_copies.join(candidates, "key")
    return joined.select("key", inline(eval_once(attach_bytes, col("data"))))


def _filter_shared_buckets(runs: DataFrame) -> DataFrame:
    shared_buckets = materialize(
        runs.groupBy("bucket").count().filter(col("count") > 1), "buckets"
    )
    return lookup_join(runs, shared_buckets, "bucket", row_id=["key", "start"])


def _find_repeated_runs(runs: DataFrame, window: int, runs_per_hand: int) -> DataFrame:
    """Return runs whose windows all occur more than once. The runs may overlap."""
    resolved_dfs = []
    leads_per_bucket = count_anchor_positions(window)
    while True:
        n_chunks = ceil(col("count") / runs_per_hand)
        chunk_id = pmod(xxhash64("key", "start"), n_chunks)
        salted = runs.withColumns({"hand": chunk_id, "is_crowded": n_chunks > 1}).drop(
            "count"
        )
        salted = salted.repartition("bucket", "hand").sortWithinPartitions(
            "bucket", "hand"
        )
        result = salted.mapInArrow(
            partial(_find_repeats_in_chunks, window=window),
            f"{_RUN_SCHEMA}, data binary",
        )
        result = materialize(result, "sorted")
        resolved_dfs.append(result.filter(isnull("lead")))
        unresolved = result.filter(isnotnull("lead"))
        if not unresolved.count():
            return reduce(DataFrame.union, resolved_dfs)
        leads_per_bucket = math.ceil(leads_per_bucket / _LEAD_CLASSES)
        runs = _filter_shared_buckets(
            _refine_buckets(unresolved, window, leads_per_bucket)
        )


def _refine_buckets(runs: DataFrame, window: int, width: int) -> DataFrame:
    """Split runs into ranges of ``width`` leads and rebucket on the bytes their windows share."""
    lead, min_lead = col("lead"), col("lowest")
    last_lead = lead - col("n_windows") + 1
    range_starts = sequence(last_lead - last_lead % width, lead, lit(width))
    first_lead = least(lead, min_lead + (width - 1))
    n_windows = first_lead - greatest(last_lead, min_lead) + 1
    shared_bytes = substring("data", lead - min_lead + 1, window - width + 1)
    return runs.withColumn("lowest", explode(range_starts)).select(
        "key",
        (col("start") + lead - first_lead).alias("start"),
        n_windows.alias("n_windows"),
        first_lead.alias("lead"),
        xxhash64(min_lead, shared_bytes).alias("bucket"),
        substring("data", lead - first_lead + 1, n_windows + (window - 1)).alias(
            "data"
        ),
    )


def _find_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["data"])
        runs, n_merged_windows = drop_consecutive_duplicate_runs(
            data, find_anchor_runs(data, offsets, window), window
        )
        rows = np.searchsorted(offsets, runs.start, "right") - 1
        keys = batch["key"].take(rows)
        starts = runs.start - offsets[rows]
        yield _build_run_batch(
            keys, starts, runs.n_windows, runs.lead, bucket=runs.anchor_hash
        )
        nulls = pa.nulls(len(keys), pa.int64())
        resolved = _build_run_batch(keys, starts, n_merged_windows, nulls, bucket=nulls)
        yield resolved.filter(n_merged_windows > runs.n_windows)


def _find_repeats_in_chunks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's resolved repeats, plus its distinct runs if its bucket is oversized."""
    for batch, chunk_ids in rebatch_by_group(batches, ["bucket", "hand"]):
        # Runs with identical bytes are repeats in full, so only one of them is compared further.
        content_ids = np.asarray(batch["data"].dictionary_encode().indices)
        _, distinct_rows, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        duplicate_rows = np.flatnonzero(counts[content_ids] > 1)

        data, offsets = get_bytes_and_offsets(batch["data"])
        starts = np.asarray(batch["start"])
        n_windows = np.asarray(batch["n_windows"])
        candidate_rows = distinct_rows[
            np.bincount(chunk_ids[distinct_rows])[chunk_ids[distinct_rows]] > 1
        ]
        suffixes = expand_ranges(offsets[candidate_rows], n_windows[candidate_rows])
        groups = np.repeat(chunk_ids[candidate_rows], n_windows[candidate_rows])
        repeated = np.sort(
            suffixes[find_repeated_suffixes(data, suffixes, groups, window)]
        )

        first_indices = np.flatnonzero(
            group_start_mask(repeated - np.arange(len(repeated)))
        )
        rows = np.searchsorted(offsets, repeated[first_indices], "right") - 1
        keys = batch["key"].take(np.append(duplicate_rows, rows))
        yield _build_run_batch(
            keys,
            np.append(
                starts[duplicate_rows],
                starts[rows] + repeated[first_indices] - offsets[rows],
            ),
            np.append(
                n_windows[duplicate_rows], np.diff(first_indices, append=len(repeated))
            ),
            pa.nulls(len(keys)),
            data=pa.nulls(len(keys), batch["data"].type),
        )
        unresolved = batch.take(
            distinct_rows[np.asarray(batch["is_crowded"])[distinct_rows]]
        )
        columns = unresolved.select(["key", "start", "n_windows", "lead"]).columns
        yield _build_run_batch(*columns, data=unresolved["data"])


def _build_run_batch(
    keys: pa.Array, start, n_windows, lead, **extra_columns
) -> pa.RecordBatch:
    int_columns = {"start": start, "n_windows": n_windows, "lead": lead}
    int_columns = {
        name: pa.array(values).cast(pa.int32()) for name, values in int_columns.items()
    }
    return pa.record_batch({"key": keys, **int_columns, **extra_columns})
