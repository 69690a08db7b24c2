"""Helpers to read file streams, replay tables as streams and run ``foreachBatch`` queries."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reelgrove.operators.splits import fold_column
from reelgrove.sources import files
from reelgrove.sources.incremental import IncrementalTable
from reelgrove.sources.scratch import scratch_scope

MIN_ROWS_PER_FILE = 20_000


class StreamHandle(NamedTuple):
    """A running streaming query and its output tables, keyed by name."""

    query: StreamingQuery
    tables: dict[str, IncrementalTable]

    def finish(self) -> dict[str, DataFrame]:
        """Wait for the query to terminate, then read its output tables."""
        self.query.awaitTermination()
        return {name: table.read() for name, table in self.tables.items()}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using a fixed schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_text_stream(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream lines from the text files arriving in a directory. ``line_id`` is always null."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(path)
        .select(
            lit(None).cast("bigint").alias("line_id"),
            col("_metadata.file_path").alias("file_name"),
            col("value").alias("line"),
        )
    )


def replay_as_stream(df: DataFrame, landing_dir: str, n_batches: int = 3) -> DataFrame:
    """Backfill by copying a table as is to a new landing directory and streaming it in batches."""
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / n_batches)
    parallelism = spark.sparkContext.defaultParallelism
    files_per_batch = max(1, min(parallelism, rows_per_batch // MIN_ROWS_PER_FILE))
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(landing_dir)
    n_files = sum(
        name.startswith("part-") for name in files.list_names(spark, landing_dir)
    )
    return read_parquet_stream(
        spark, landing_dir, df.schema.toDDL(), math.ceil(n_files / n_batches)
    )


def replay_in_ranges(
    df: DataFrame, landing_dir: str, order_by: str, waves: int = 3
) -> Iterator[DataFrame]:
    """Backfill ``landing_dir`` one ``order_by`` range at a time, yielding its stream after each."""
    range_col = fold_column(df, waves, order_by)
    for range_id in range(1, waves + 1):
        df.filter(range_col == range_id).write.mode("append").parquet(landing_dir)
        yield df.sparkSession.readStream.schema(df.schema).parquet(landing_dir)


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from ``output/checkpoint`` if it exists.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the query runs until stopped;
    otherwise it terminates after processing all available input. On restart, Spark may replay the
    last batch with the same ID. :class:`IncrementalTable` skips committed batch IDs, which gives
    exactly-once semantics.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_in_scratch_scope
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output}/checkpoint").start()
