"""Word count operators.

Case, punctuation and Unicode forms are not normalized, and empty tokens count as words.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    spark_partition_id,
)

from reelgrove.functions.text import split_lines, split_words
from reelgrove.operators.partitioning import repartition_if_small

SKETCH_MERGE_GROUPS = 256


def explode_lines(documents: DataFrame) -> DataFrame:
    """Explode each document's ``text`` into one row per ``line``."""
    line = explode(split_lines(col("text"))).alias("line")
    return repartition_if_small(documents, documents.columns).select(line)


def tokenize(lines: DataFrame) -> DataFrame:
    """Return one row per token with its ``line_id``, 1-based ``position`` and ``word``."""
    words = lines.select(
        "line_id", posexplode(split_words(col("line"))).alias("place", "word")
    )
    return words.select("line_id", (col("place") + 1).alias("position"), "word")


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per ``word`` occurrence."""
    return lines.select(explode(split_words(col("line"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Return each ``word`` and its count ``n``. Map-side aggregation avoids skew from hot keys."""
    return explode_words(lines).groupBy("word").agg(count("*").alias("n"))


def add_word_counts(saved_counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge new lines into saved counts, returning ``n_saved``, ``n_added`` and their sum ``n``."""
    saved_df = saved_counts.select(
        "word", col("n").alias("n_saved"), lit(0).alias("n_added")
    )
    added_df = explode_words(lines).withColumns({"n_saved": lit(0), "n_added": lit(1)})
    sum_exprs = (F.sum(name).alias(name) for name in ("n_saved", "n_added"))
    counts = saved_df.unionByName(added_df).groupBy("word").agg(*sum_exprs)
    return counts.withColumn("n", col("n_saved") + col("n_added"))


def find_frequent_words(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find words with a relative frequency of at least ``min_support``.

    To avoid shuffling the vocabulary, each task builds a fixed-size frequent-items sketch, and the
    sketches are merged in two stages. There are no false negatives. ``n_estimate`` never
    underestimates, and overestimates by less than ``min_support * n_total / 2``, where ``n_total``
    is the exact total word count.
    """
    max_items = math.ceil(10 / min_support)
    top_k = math.ceil(2 / min_support)
    merge_group = (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("group")
    sketches = (
        explode_words(lines)
        .groupBy(merge_group)
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items}) AS sketch"),
            count("*").alias("n"),
        )
    )
    # Spark cannot combine zero sketches; a constant grouping key avoids that case on empty input.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        F.sum("n").alias("n_total"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "n_total"
        )
        .toDF("word", "n_estimate", "n_total")
        .filter(col("n_estimate") >= floor(min_support * col("n_total")))
    )
