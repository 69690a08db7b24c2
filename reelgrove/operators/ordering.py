"""Row numbering for a whole table or a skewed key, without a single-partition sort.

Rows are range partitioned and numbered within each range, then offset by the row count of the
preceding ranges. Range boundaries come from a ``sample`` of the rows. A job that numbers the same
table in several ways can compute the sample once and pass it in.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from reelgrove.functions.vectors import array_literal
from reelgrove.operators.partitioning import (
    max_broadcast_rows,
    collect_within_limit,
    find_hot_keys,
    sample_rows,
    get_shuffle_partitions,
    get_bucket_count,
)
from reelgrove.sources.scratch import materialize

MIN_ROWS_PER_FILE = 20_000
# Spark pads part file numbers to five digits; beyond that, file names no longer sort in order.
MAX_ORDERED_FILES = 100_000

# Allows for a run's counts and a long file path.
_BYTES_PER_RUN = 1024

_RANGE_COL = "_range"
_OFFSET_COL = "_offset"
_SERIAL_COL = "_serial"


class InputOrder:
    """1-based row positions, ordered by a unique, non-null numeric column."""

    def __init__(
        self, df: DataFrame, order_by: str = "line_id", sample: pa.Table | None = None
    ):
        self._order_by = order_by
        sample = sample_rows(df.select(order_by)) if sample is None else sample
        self._ranged = _with_range_id(df, order_by, sample)
        self._offsets = _range_offsets(self._ranged.groupBy(_RANGE_COL).count())

    @property
    def size(self) -> int:
        """The number of rows."""
        return self._offsets[-1]

    def numbered(self) -> DataFrame:
        """Return all rows with a ``position`` column."""
        return self._number(self._ranged)

    def keys_at(self, positions: Sequence[int]) -> list:
        """Return the sort keys at ``positions``, sorting only the ranges that contain them."""
        range_ids = [bisect_left(self._offsets, position) - 1 for position in positions]
        numbered_df = self._number(self._ranged.filter(col(_RANGE_COL).isin(range_ids)))
        matched_df = numbered_df.filter(col("position").isin(list(positions)))
        key_by_position = dict(matched_df.select("position", self._order_by).collect())
        return [key_by_position[position] for position in positions]

    def _number(self, ranged_df: DataFrame) -> DataFrame:
        offset = array_literal(self._offsets, "bigint")[col(_RANGE_COL)]
        local_row_num = row_number().over(
            Window.partitionBy(_RANGE_COL).orderBy(self._order_by)
        )
        return ranged_df.withColumn("position", offset + local_row_num).drop(_RANGE_COL)


def with_row_number_by_key(
    df: DataFrame,
    key: str,
    output_col: str,
    order_by: str = "line_id",
    sample: pa.Table | None = None,
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``. Rows with a null key get null.

    Only hot keys are split into ranges, so the data is shuffled once and the offset table is small.
    """
    sample = sample_rows(df.select(key, order_by)) if sample is None else sample
    hot_keys = find_hot_keys(df.sparkSession, sample.select([key])).selectExpr(
        key, "true AS _is_hot"
    )
    ranged_df = _with_range_id(df, order_by, sample)

    range_sizes = ranged_df.join(hot_keys, key).groupBy(key, _RANGE_COL).count()
    offset = F.sum("count").over(Window.partitionBy(key).orderBy(_RANGE_COL)) - col(
        "count"
    )
    offsets_df = range_sizes.select(key, _RANGE_COL, offset.alias(_OFFSET_COL))

    should_split = col("_is_hot") | col(key).isNull()
    local_row_num = row_number().over(
        Window.partitionBy(key, _RANGE_COL).orderBy(order_by)
    )
    row_num = when(
        col(key).isNotNull(), coalesce(_OFFSET_COL, lit(0)) + col(output_col)
    )
    return (
        ranged_df.join(hot_keys, key, "left")
        .withColumn(_RANGE_COL, when(should_split, col(_RANGE_COL)).otherwise(0))
        .withColumn(output_col, local_row_num)
        .join(offsets_df, [key, _RANGE_COL], "left")
        .select(*df.columns, row_num.alias(output_col))
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``, ordered by arbitrary columns."""
    sorted_df = df.orderBy(*order_by).withColumn("_part", spark_partition_id())
    return with_row_number_by_run(sorted_df, ["_part"], output_col).drop("_part")


def with_row_number_by_run(
    df: DataFrame, run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, ordered by ``run_cols``, then physical order.

    A run is a contiguous block of rows within one partition, such as a file split. Run sizes are
    collected to the driver if they fit the broadcast limit; otherwise they are summed per range.
    The input is materialized first so that counting and numbering see the same row order, even if
    executors are added or lost.
    """
    materialized_df = materialize(
        df.withColumn(_SERIAL_COL, monotonically_increasing_id()), "ordered"
    )
    run_stats = materialized_df.groupBy(*run_cols).agg(
        count("*").alias("size"), F.max(_SERIAL_COL).alias("last")
    )
    row_num = (col(_SERIAL_COL) + col(_OFFSET_COL)).alias(output_col)
    return materialized_df.join(
        _run_offsets(run_stats, run_cols), list(run_cols)
    ).select(*df.columns, row_num)


def sort_for_write(df: DataFrame, order_by: Sequence[str], n_rows: int) -> DataFrame:
    """Sort ``n_rows`` rows so that reading the output files in name order preserves the sort."""
    return _repartition_for_write(df, order_by, n_rows).sortWithinPartitions(*order_by)


def with_row_number_for_write(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    max_row_num: int,
    n_rows: int,
    sample: pa.Table,
) -> DataFrame:
    """Number rows per key and range partition them for writing, in a single shuffle.

    Like :func:`with_row_number_by_key`, with the first ``order_by`` column as the key and the last
    as the sort column. Row numbers above ``max_row_num`` are null. Only hot keys span partitions;
    the ranks of their first rows are precomputed.
    """
    key, *sort_cols = order_by
    sequence_col = sort_cols[-1]
    split_cols = [f"_cut_{column}" for column in sort_cols]
    hot_keys = find_hot_keys(df.sparkSession, sample.select([key])).selectExpr(
        key, "true AS _is_hot"
    )
    rank = F.rank().over(Window.partitionBy(key).orderBy(sequence_col)).alias("_rank")
    hot_key_ranks = (
        df.join(hot_keys, key)
        .select(key, sequence_col, rank)
        .filter(col("_rank") <= max_row_num)
        .distinct()
    )

    should_split = col("_is_hot") | col(key).isNull()
    split_exprs = (
        when(should_split, col(column)).alias(alias)
        for column, alias in zip(sort_cols, split_cols)
    )
    keyed_df = df.join(hot_keys, key, "left").select(*df.columns, *split_exprs)
    local_row_num = row_number().over(
        Window.partitionBy(key, *split_cols).orderBy(sequence_col)
    )
    row_num = col(output_col) + when(isnull(split_cols[-1]), 0).otherwise(
        col("_rank") - 1
    )
    return (
        _repartition_for_write(keyed_df, [key, *split_cols], n_rows)
        .withColumn(output_col, local_row_num)
        .join(broadcast(hot_key_ranks), [key, sequence_col], "left")
        .select(
            *df.columns,
            when(isnotnull(key) & (row_num <= max_row_num), row_num).alias(output_col),
        )
    )


def take_first_rows(df: DataFrame, n: int, order_by: str = "line_id") -> DataFrame:
    """Return the first ``n`` rows in input order. Each task keeps only its local top ``n``."""
    return df.orderBy(order_by).limit(n)


def _repartition_for_write(
    df: DataFrame, order_by: Sequence[str], n_rows: int
) -> DataFrame:
    target_files = max(1, n_rows // MIN_ROWS_PER_FILE)
    num_files = min(
        target_files, get_shuffle_partitions(df.sparkSession), MAX_ORDERED_FILES
    )
    return df.repartitionByRange(num_files, *order_by)


def _run_offsets(run_stats: DataFrame, run_cols: Sequence[str]) -> DataFrame:
    """Compute each run's row id offset: the cumulative ``size`` minus the run's ``last`` id."""
    spark = run_stats.sparkSession
    local_stats = collect_within_limit(
        run_stats, max_broadcast_rows(spark, _BYTES_PER_RUN)
    )
    if local_stats is not None:
        local_stats = local_stats.sort_by(
            [(column, "ascending") for column in run_cols]
        )
        offsets = np.cumsum(local_stats["size"]) - np.asarray(local_stats["last"])
        return spark.createDataFrame(
            local_stats.select(run_cols).append_column(_OFFSET_COL, [offsets])
        )
    ranged_df = run_stats.repartitionByRange(get_bucket_count(spark), *run_cols)
    ranged_df = materialize(
        ranged_df.withColumn(_RANGE_COL, spark_partition_id()), "runs"
    )
    range_offsets = array_literal(
        _range_offsets(ranged_df.groupBy(_RANGE_COL).sum("size")), "bigint"
    )
    running_total = F.sum("size").over(
        Window.partitionBy(_RANGE_COL).orderBy(*run_cols)
    )
    return ranged_df.select(
        *run_cols,
        (range_offsets[col(_RANGE_COL)] + running_total - col("last")).alias(
            _OFFSET_COL
        ),
    )


def _range_offsets(range_sizes: DataFrame) -> list[int]:
    """Return the starting row offset of each range, followed by the total row count.

    The collect is bounded because the number of ranges never exceeds the bucket count.
    """
    sizes = dict(range_sizes.collect())
    return [
        0,
        *accumulate(
            sizes.get(range_id, 0) for range_id in range(max(sizes, default=0) + 1)
        ),
    ]


def _with_range_id(df: DataFrame, order_by: str, sample: pa.Table) -> DataFrame:
    values = np.sort(np.asarray(sample[order_by], dtype=np.float64))
    step = max(1, math.ceil(len(values) / get_bucket_count(df.sparkSession)))
    boundaries = np.unique(values[step::step]).tolist() or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_by,
        outputCol=_RANGE_COL,
    )
    return bucketizer.transform(df).withColumn(_RANGE_COL, col(_RANGE_COL).cast("int"))
