"""Pack documents into training sequences of several context sizes.

A single shuffle assigns the texts to random shards. Each shard is tokenized once and packed tier by
tier, filling unused space in long windows from shorter tiers, so tokens are never shuffled. The
sequences are then grouped into training steps of equal size and nearly equal attention cost (Yao et
al., 2025, "Hierarchical Balance Packing").
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelgrove.functions.draws import DEFAULT_SEED
from reelgrove.llm.columns import null_to_empty
from reelgrove.llm.prefix_sums import with_prefix_sum
from reelgrove.llm.tiers import TieredPool
from reelgrove.llm.tokens import TextEncoder
from reelgrove.operators.partitioning import get_bucket_count
from reelgrove.sources.scratch import materialize

_INTEGER_COLUMNS = (
    "doc_id",
    "row_no",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "tier",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
# Row and sequence ids hold the shard number in the high bits and a per-shard counter in the low bits.
_SHARD_SHIFT = 32


@dataclass(frozen=True)
class PackingSettings:
    """Context sizes, end-of-document token id and sharding settings for sequence packing.

    Each shard holds about ``shard_bytes`` of text and produces at most one partial sequence. A
    task buffers at most ``pool_tokens`` tokens plus one document.
    """

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    end_id: int = 0
    shard_bytes: int = 1 << 20
    pool_tokens: int = 1 << 21
    seed: int = DEFAULT_SEED


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Each token is in exactly one piece.

    A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, from index ``start``;
    ``ids`` holds them as little-endian uint32 values. It is placed at ``offset`` in
    ``sequence_id``, a contiguously packed sequence with context size ``tier``.

    Null or empty text produces only the end-of-document token, and long texts are never truncated.
    Duplicate rows and null ids are packed normally and distinguished by ``row_no``. Ties in length
    are broken by a seeded hash, so results are deterministic. Empty input returns no rows.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row] for b in batches for row in zip(*b.columns)
        )
        for shard, shard_rows in groupby(rows, key=itemgetter(0)):
            yield from _ShardPacker(shard, settings).pack(shard_rows, encoder)

    return _shard_documents(docs, settings).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def plan_steps(
    pieces: DataFrame, n_workers: int = 8, worker_tokens: int = 8192
) -> DataFrame:
    """Return ``tier``, ``n_tokens``, ``attention_cost``, ``step`` and ``worker`` per sequence.

    Each step gives every worker ``worker_tokens`` tokens from one tier. Steps are numbered per
    tier, and only the last in a tier may be partial. Sequences are grouped by similar attention
    cost (the sum of squared piece lengths) and assigned to workers in snake order to avoid
    stragglers. Shuffle the step order before training.
    """
    length = col("length")
    sequences = pieces.groupBy("sequence_id", "tier").agg(
        F.sum(length).alias("n_tokens"), F.sum(length * length).alias("attention_cost")
    )
    order_by = [desc("attention_cost"), "sequence_id"]
    ranked = with_prefix_sum(sequences, "place", lit(1), col("tier"), order_by)
    sequences_per_worker = greatest(floor(worker_tokens / col("tier")), lit(1))
    cycle_index = col("place") % (2 * n_workers)
    return ranked.select(
        *sequences.columns,
        floor(col("place") / (n_workers * sequences_per_worker)).alias("step"),
        least(cycle_index, 2 * n_workers - 1 - cycle_index).cast("int").alias("worker"),
    )


def _shard_documents(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Return ``shard``, ``doc_id`` and ``text``, with each shard contiguous and randomly ordered."""
    rows = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    rows = rows.withColumn("draw", xxhash64(lit(settings.seed), "doc_id", "text"))
    row_bytes = octet_length("text") + 1
    bytes_by_hash = rows.groupBy("draw").agg(
        F.sum(row_bytes).alias("all"), F.min(row_bytes).alias("one")
    )
    totals = bytes_by_hash.agg(F.sum("all"), F.max(col("all") - col("one"))).fillna(1)
    n_bytes, max_duplicate_bytes = totals.first()
    if max_duplicate_bytes > max(
        settings.shard_bytes, n_bytes / get_bucket_count(docs.sparkSession)
    ):
        # Duplicates differ only by position, so salt with it. Materialize to keep it stable on retry.
        salted = rows.withColumn(
            "draw", xxhash64("draw", monotonically_increasing_id())
        )
        rows = materialize(salted, "numbered")
    shard = pmod("draw", lit(math.ceil(n_bytes / settings.shard_bytes)))
    sharded = rows.withColumn("shard", shard).repartition("shard")
    return sharded.sortWithinPartitions("shard", "draw").select(
        "shard", "doc_id", "text"
    )


class _ShardPacker:
    """Packs one shard by streaming its documents through a bounded token pool."""

    def __init__(self, shard: int, settings: PackingSettings):
        self._packing = settings
        self._first_number = self._sequence_id = shard << _SHARD_SHIFT
        self._pool = TieredPool(settings.tiers)
        self._documents: dict[int, tuple[int | None, np.ndarray]] = {}
        self._unplaced: dict[int, int] = {}

    def pack(
        self, rows: Iterable[list], encoder: TextEncoder
    ) -> Iterator[pa.RecordBatch]:
        end_token = np.array([self._packing.end_id], dtype="<u4")
        # Keep a full window of tokens buffered so no window is underfilled before the shard ends.
        reserve = max(self._packing.tiers)
        for row_no, (_, doc_id, text) in enumerate(rows, start=self._first_number):
            ids = np.concatenate([encoder.encode(text), end_token], dtype="<u4")
            self._documents[row_no], self._unplaced[row_no] = (doc_id, ids), len(ids)
            self._pool.add(row_no, len(ids))
            if self._pool.n_tokens >= self._packing.pool_tokens:
                yield self._drain(reserve)
        yield self._drain(0)

    def _drain(self, reserve: int) -> pa.RecordBatch:
        rows = []
        for tier, pieces in self._pool.windows(reserve):
            offset = 0
            for length, row_no, start in pieces:
                doc_id, ids = self._documents[row_no]
                piece = (doc_id, row_no, len(ids), start, length)
                placement = (self._sequence_id, tier, offset)
                rows.append((*piece, *placement, ids[start : start + length].tobytes()))
                offset += length
                self._unplaced[row_no] -= length
                if not self._unplaced[row_no]:
                    del self._documents[row_no], self._unplaced[row_no]
            self._sequence_id += 1
        return pa.record_batch(
            list(zip(*rows)) or [[]] * len(_PIECE_SCHEMA), schema=_PIECE_SCHEMA
        )
