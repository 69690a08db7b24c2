"""Word count jobs. Each writes directly to its output directory and fails if it already exists."""

from pyspark.sql import SparkSession

from reelgrove.operators.words import add_word_counts, word_count
from reelgrove.plans.run import JobRun
from reelgrove.sources.lines import LineSource, read_lines
from reelgrove.sources.scratch import materialize
from reelgrove.sources.word_counts import read_word_counts, write_word_counts


def word_count_job(spark: SparkSession, files: LineSource, output: str) -> JobRun:
    """Count the words in text files and write the results as ``(word,count)`` lines."""
    write_word_counts(word_count(read_lines(spark, files)), output)
    return JobRun(output, tables={"counts": read_word_counts(spark, output)})


def merge_word_counts_job(
    spark: SparkSession, saved: str, files: LineSource, output: str
) -> JobRun:
    """Merge word counts from new files into saved counts without reprocessing the original text."""
    merged_counts = add_word_counts(
        read_word_counts(spark, saved), read_lines(spark, files)
    )
    merged_counts = materialize(merged_counts, "counts")
    write_word_counts(merged_counts, output)
    return JobRun(output, tables={"counts": merged_counts})
