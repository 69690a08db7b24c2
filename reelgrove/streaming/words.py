"""Streaming word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrove.operators.words import word_count
from reelgrove.sources.incremental import IncrementalTable
from reelgrove.streaming.feeds import StreamHandle, start_foreach_batch


def word_count_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table of ``word`` and ``n`` written by :func:`count_words`."""
    return IncrementalTable(
        spark,
        f"{output}/counts",
        "word string, n bigint",
        lambda counts: counts.groupBy("word").agg(F.sum("n").alias("n")),
    )


def count_words(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamHandle:
    """Update ``counts`` incrementally. The vocabulary is stored there, not in executor memory."""
    counts = word_count_table(lines.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts.add(word_count(batch), batch_id, is_merged=True)

    return StreamHandle(
        start_foreach_batch(lines, output, process_batch, every), {"counts": counts}
    )
