"""Find near-duplicate 64-bit fingerprints by Hamming distance, using multi-index hashing.

If two fingerprints differ in at most d bits, then one of their halves differs in at most d // 2
(Norouzi, Punjani and Fleet, 2012, "Fast Search in Hamming Space with Multi-Index Hashing"). Each
fingerprint is therefore indexed in one table per half, and probes the buckets in the small Hamming
ball around that half. Candidate pairs within a bucket are then compared on all 64 bits.

Hot buckets are instead re-indexed recursively on the halves of their remaining bits. After three
levels, at most 256 fingerprints can share a bucket. Re-indexing does not lose any edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, call_function, col, explode, lit

from reelgrove.functions.vectors import array_literal
from reelgrove.llm.batches import expand_ranges, slice_by_budget, rebatch_by_group
from reelgrove.llm.components import EDGE_SCHEMA, contract_local_edges
from reelgrove.operators.partitioning import lookup_join
from reelgrove.sources.scratch import materialize

HOT_BUCKET_THRESHOLD = 1024

_SEGMENT_WIDTHS = (32, 16, 8)
# Above this distance, the Hamming ball around a 32-bit segment has tens of thousands of values.
_MAX_SUPPORTED_DISTANCE = 7
_COMPARISON_BATCH_SIZE = 1 << 20
# A bucket is keyed by the offset of its unindexed bits and the values of its indexed bits.
_BUCKET_KEYS = ["open_at", "key"]


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return (``node``, ``parent``) edges between the distinct values of column ``fingerprint``.

    The edges have the same connected components as the set of all pairs within ``max_distance``
    bits, but a dense cluster produces only a few edges per member instead of every pair.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be 0 to {_MAX_SUPPORTED_DISTANCE} bits, not {max_distance}."
        )
    probes = fingerprints.selectExpr(
        "fingerprint", "0 AS open_at", "0L AS key", "0 AS flips"
    )
    finalized_probes = []
    for width in _SEGMENT_WIDTHS:
        segments = _split_segments(probes, width)
        probes = _expand_hamming_ball(segments, width, max_distance)
        if width == _SEGMENT_WIDTHS[-1]:
            break
        bucket_sizes = segments.groupBy(*_BUCKET_KEYS, "segment_at").count()
        hot_buckets = materialize(
            bucket_sizes.filter(col("count") > hot_bucket_threshold), "crowded"
        )
        if not hot_buckets.count():
            break
        # Fingerprints in a hot bucket also probe its neighbours. Empty neighbours can be skipped.
        neighbours = _with_bit_flips(hot_buckets, width, max_distance // 2).withColumn(
            "key", col("flipped")
        )
        hot_keys = materialize(neighbours.select(_BUCKET_KEYS).distinct(), "busy")
        nonempty_hot_keys = materialize(
            hot_keys.join(bucket_sizes, _BUCKET_KEYS, "left_semi"), "occupied"
        )
        finalized_probes.append(
            lookup_join(probes, hot_keys, _BUCKET_KEYS, "left_anti", ["fingerprint"])
        )
        probes = lookup_join(
            probes, nonempty_hot_keys, _BUCKET_KEYS, "left_semi", ["fingerprint"]
        )
        probes = materialize(probes, "visits")

    buckets = reduce(DataFrame.unionByName, [*finalized_probes, probes]).repartition(
        *_BUCKET_KEYS
    )
    compare = partial(_compare_within_buckets, max_distance=max_distance)
    return buckets.sortWithinPartitions(*_BUCKET_KEYS, "flips").mapInArrow(
        compare, EDGE_SCHEMA
    )


def _shift_to_segment(bits: Column) -> Column:
    return call_function("shiftleft", bits.cast("bigint"), col("segment_at"))


def _split_segments(probes: DataFrame, width: int) -> DataFrame:
    """Explode each row into two, adding the lower or upper half of the unindexed bits to the key."""
    lower = col("open_at")
    upper = col("open_at") + width
    segment = col("fingerprint").bitwiseAND(_shift_to_segment(lit(2**width - 1)))
    return probes.withColumn("segment_at", explode(array(lower, upper))).withColumns(
        {
            "open_at": lower + upper - col("segment_at"),
            "key": col("key").bitwiseOR(segment),
        }
    )


def _with_bit_flips(segments: DataFrame, width: int, radius: int) -> DataFrame:
    bits = [1 << position for position in range(width)]
    masks = [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]
    flips = segments.withColumn("flip", explode(array_literal(masks, "bigint")))
    return flips.withColumn(
        "flipped", col("key").bitwiseXOR(_shift_to_segment(col("flip")))
    )


def _expand_hamming_ball(
    segments: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Return the buckets to probe. Rows with zero flips are the index entries of their bucket."""
    flips = col("flips")
    new_flips = bit_count("flip")
    # A pair only needs to be found from one side, so the first flips only probe smaller keys.
    is_needed = (flips > 0) | (col("flipped") <= col("key"))
    return (
        _with_bit_flips(segments, width, max_distance // 2)
        .filter((2 * new_flips <= max_distance - flips) & is_needed)
        .withColumns({"key": col("flipped"), "flips": flips + new_flips})
        .select("fingerprint", *_BUCKET_KEYS, "flips")
    )


def _compare_within_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch, bucket_ids in rebatch_by_group(batches, _BUCKET_KEYS):
        fingerprints = np.asarray(batch["fingerprint"])
        is_entry = np.asarray(batch["flips"]) == 0
        # Index entries sort first within each bucket.
        first_entry = np.searchsorted(bucket_ids, bucket_ids)
        n_entries = np.bincount(bucket_ids[is_entry], minlength=bucket_ids[-1] + 1)[
            bucket_ids
        ]
        nodes = parents = np.empty(0, dtype=np.int64)
        for chunk in slice_by_budget(n_entries, _COMPARISON_BATCH_SIZE):
            probes = np.repeat(fingerprints[chunk], n_entries[chunk])
            entries = fingerprints[expand_ranges(first_entry[chunk], n_entries[chunk])]
            distances = np.bitwise_count((probes ^ entries).view(np.uint64))
            is_match = (distances > 0) & (distances <= max_distance)
            nodes, parents = contract_local_edges(
                np.append(nodes, probes[is_match]),
                np.append(parents, entries[is_match]),
            )
        yield pa.record_batch({"node": nodes, "parent": parents})
