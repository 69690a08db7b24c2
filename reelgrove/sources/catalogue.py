"""Readers for the pipe-delimited movie catalogue: ID, title, other fields; no header or quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split, when

from reelgrove.functions.fields import with_columns_once, to_integer
from reelgrove.operators.ratings import get_latest_titles
from reelgrove.sources.lines import (
    LineSource,
    parse_lines,
    quarantine_rejected,
    clear_accepted_lines,
)
from reelgrove.sources.tables import TableSource, as_table, is_text_source


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Parse ``movie_id`` and the verbatim ``title``, adding a ``reason`` for invalid lines."""
    fields = split("line", r"\|", 3)
    parsed = with_columns_once(
        lines, movie_id=to_integer(get(fields, 0)), title=get(fields, 1)
    )
    reason = when(col("title").isNull(), "too_few_fields").when(
        col("movie_id").isNull(), "bad_movie"
    )
    return clear_accepted_lines(parsed.withColumn("reason", reason))


def read_titles(
    spark: SparkSession,
    source: LineSource,
    quarantine_path: str,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read one title per movie from its last valid line, and quarantine invalid lines."""
    parsed = parse_lines(spark, source, parse_catalogue, encoding)
    return get_latest_titles(quarantine_rejected(parsed, quarantine_path, strict))


def load_titles(
    spark: SparkSession,
    source: TableSource,
    quarantine_path: str,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load one title per movie from a ``movies`` table or catalogue file (:func:`read_titles`)."""
    if is_text_source(spark, source):
        return read_titles(spark, source, quarantine_path, strict, encoding)
    return get_latest_titles(as_table(spark, source, "movies"))
