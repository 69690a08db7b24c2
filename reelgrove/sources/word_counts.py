"""Read and write word counts as text files with one unescaped ``(word,count)`` line per word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, length, lit, substring_index

from reelgrove.sources import files


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``word`` and ``n`` to a new directory. Fail without writing if it already exists."""
    if files.exists(counts.sparkSession, path):
        raise FileExistsError(f"{path} already exists and was left untouched.")
    line = concat(lit("("), "word", lit(","), col("n").cast("string"), lit(")"))
    counts.select(line).write.text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read word counts, splitting on the last comma as words may contain commas and parentheses."""
    content = col("value").substr(lit(2), length("value") - 2)
    count_str = substring_index(content, ",", -1)
    word = left(content, length(content) - length(count_str) - 1)
    return spark.read.text(path).select(
        word.alias("word"), count_str.cast("bigint").alias("n")
    )
