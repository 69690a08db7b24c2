"""DataFrame size checks and skew-aware joins.

Samples are only used to choose the partitioning. They never affect results.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelgrove.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.reelgrove.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

SLICES_PER_PARTITION = 4
MAX_SLICES = 40_000
SAMPLED_ROWS_PER_SLICE = 50
STREAM_PIECES = 8
TARGET_BYTES_PER_TASK = 128 << 10

SALT_COL = "_salt"
_SALT_BUCKETS_COL = "_pieces"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of equal-sized buckets needed to keep hash partitioning balanced."""
    return min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)


def max_broadcast_rows(spark: SparkSession, row_bytes: int) -> int:
    """Return the maximum number of model rows that may be collected and broadcast."""
    limit_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return max(1, limit_bytes // row_bytes)


def collect_within_limit(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it has at most ``max_rows`` rows.

    Otherwise return None, in which case the caller needs a fallback.
    """
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def is_broadcastable(df: DataFrame, parts: int = 1) -> bool:
    """Check whether the estimated size, divided by ``parts``, fits the broadcast join threshold."""
    threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    return _estimate_size_bytes(df) <= parts * threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an aggregate with a large size estimate so join planning uses its actual size."""
    return df if is_broadcastable(df) else materialize(df, "sized")


def repartition_if_small(
    df: DataFrame, row_id: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // TARGET_BYTES_PER_TASK
    )
    should_repartition = (
        num_partitions > 1
        and size_bytes <= _get_sql_conf(spark).filesMaxPartitionBytes()
    )
    return df.repartition(num_partitions, *row_id) if should_repartition else df


def sample_rows(df: DataFrame, n_rows: int | None = None) -> pa.Table:
    """Collect a uniform sample of a few dozen rows per bucket, regardless of table size.

    Triggers a count unless ``n_rows`` is given.
    """
    sample_size = SAMPLED_ROWS_PER_SLICE * get_bucket_count(df.sparkSession)
    n_rows = df.count() if n_rows is None else n_rows
    return df.sample(sample_size / max(n_rows, sample_size), seed=0).toArrow()


def find_hot_keys(spark: SparkSession, sample: pa.Table) -> DataFrame:
    """Return the sampled keys that fill more than one bucket, each with its salt bucket count.

    There are fewer hot keys than buckets, so the result is safe to broadcast.
    """
    key_counts = (
        sample.drop_null().group_by(sample.column_names).aggregate([([], "count_all")])
    )
    key_fractions = np.asarray(key_counts["count_all"]) / max(sample.num_rows, 1)
    salt_buckets = np.ceil(key_fractions * get_bucket_count(spark)).astype(np.int64)
    hot_keys = (
        key_counts.select(sample.column_names)
        .append_column(_SALT_BUCKETS_COL, [salt_buckets])
        .filter(salt_buckets > 1)
    )
    return broadcast(spark.createDataFrame(hot_keys))


def with_salt(df: DataFrame, hot_keys: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Add a salt column that spreads null keys and keys from :func:`find_hot_keys` across buckets.

    The salt is a hash of ``row_id``, the columns that identify a row within its key, so it is
    deterministic across task retries.
    """
    *key_cols, _ = hot_keys.columns
    null_key_buckets = (when(col(key).isNull(), MAX_SLICES) for key in key_cols)
    salt = pmod(
        xxhash64(*row_id), coalesce(*null_key_buckets, _SALT_BUCKETS_COL, lit(1))
    )
    return (
        df.join(hot_keys, key_cols, "left")
        .withColumn(SALT_COL, salt)
        .drop(_SALT_BUCKETS_COL)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_id: Sequence[str] = ("line_id",),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a DataFrame with potentially skewed join keys to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Spark broadcasts a small lookup
    table. Larger ones use a shuffle join that salts the hot keys and replicates only their lookup
    rows. ``keys_like`` is a cheaper DataFrame to sample for hot keys in place of ``df``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, join_keys, how)
    use_shuffle_hash = is_broadcastable(
        lookup_df, parts=get_shuffle_partitions(df.sparkSession)
    )
    sample_source = df if keys_like is None else keys_like
    if sample_source.isStreaming:
        # A stream's hot keys are not known in advance, so salt every key into a few buckets.
        salted_df = df.withColumn(SALT_COL, pmod(xxhash64(*row_id), lit(STREAM_PIECES)))
        lookup_df = lookup_df.withColumn(_SALT_BUCKETS_COL, lit(STREAM_PIECES))
    else:
        hot_keys = find_hot_keys(
            df.sparkSession, sample_rows(sample_source.select(join_keys))
        )
        salted_df = with_salt(df, hot_keys, row_id)
        lookup_df = lookup_df.join(hot_keys, join_keys, "left")
    salts = sequence(lit(0), coalesce(_SALT_BUCKETS_COL, lit(1)) - 1)
    replicated_df = lookup_df.withColumn(SALT_COL, explode(salts)).drop(
        _SALT_BUCKETS_COL
    )
    if use_shuffle_hash:
        # A shuffle hash join built on the lookup table avoids sorting the larger side.
        replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [*join_keys, SALT_COL], how).drop(SALT_COL)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
