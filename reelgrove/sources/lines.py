"""Read text files as DataFrames of numbered lines and quarantine invalid lines.

A *parser* adds typed columns and a rejection ``reason`` that is null for valid lines.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, decode, lit, when

from reelgrove.operators.ordering import with_row_number_by_run
from reelgrove.operators.partitioning import (
    lookup_join,
    materialize_if_large,
    repartition_if_small,
)
from reelgrove.sources.scratch import materialize, write_and_reload

# One or more text file paths, or a DataFrame of previously loaded lines.
LineSource = DataFrame | str | Sequence[str]

_FILE_SPLIT_COLUMNS = ("scan", "file_name", "block_start")


class RejectedInputError(ValueError):
    """Raised when input rows are rejected in strict mode."""


def read_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read all lines, including blank ones, into a ``line`` column with no ordering guarantee."""
    if isinstance(source, DataFrame):
        return source.select("line")
    return spark.read.text(_normalize_paths(source)).toDF("line")


def parse_lines(
    spark: SparkSession,
    source: LineSource,
    parser: Callable[[DataFrame], DataFrame],
    encoding: str = "UTF-8",
) -> DataFrame:
    """Parse each line once and materialize the result with its ``line_id`` and ``file_name``.

    Lines are numbered from 1 in the given path order, then by file name within a directory.
    ``encoding`` must be UTF-8 or a single-byte encoding such as ISO-8859-1.
    """
    if isinstance(source, DataFrame):
        return materialize(parser(repartition_if_small(source)), "parsed")
    line = col("value")
    if encoding.upper() != "UTF-8":
        line = decode(line.cast("binary"), encoding)
    scans = [
        spark.read.text(paths).select(
            lit(scan_index).alias("scan"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            line.alias("line"),
        )
        for scan_index, paths in enumerate(_split_sorted_runs(_normalize_paths(source)))
    ]
    parsed = parser(reduce(DataFrame.union, scans))
    numbered = with_row_number_by_run(parsed, _FILE_SPLIT_COLUMNS, "line_id")
    return numbered.select("line_id", *parsed.columns).drop("scan", "block_start")


def read_numbered_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read raw lines, numbered as in :func:`parse_lines`."""
    if isinstance(source, DataFrame):
        return source
    return parse_lines(spark, source, parser=lambda lines: lines)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file without requiring a file to fit in a single task."""
    headers = (
        lines.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    return lines.join(materialize_if_large(headers), "line_id", "left_anti")


def clear_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Set the raw ``line`` to null on accepted rows, since only quarantined rows need it."""
    return parsed.withColumn("line", when(col("reason").isNotNull(), col("line")))


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows with no rejection ``reason``."""
    return parsed.filter(col("reason").isNull()).drop("line", "reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the source location, raw text and rejection reason of each rejected row."""
    location_cols = (
        ["line_id", "file_name"] if "file_name" in parsed.columns else ["line_id"]
    )
    return parsed.filter(col("reason").isNotNull()).select(
        *location_cols, "line", "reason"
    )


def quarantine_rejected(
    parsed: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Quarantine the rejected rows of a materialized DataFrame and return the accepted rows.

    In strict mode, any rejected rows raise :class:`RejectedInputError` after they are written.
    """
    rejected = write_and_reload(filter_rejected(parsed), quarantine_path)
    if strict and (first_row := rejected.orderBy("line_id").first()):
        raise RejectedInputError(
            f"{rejected.count()} rows were rejected, the first at line_id {first_row.line_id} "
            f"({first_row.reason}). They are listed in {quarantine_path}."
        )
    return filter_accepted(parsed)


def summarize_files(
    files: DataFrame, parsed: DataFrame, file_sums: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_rejected`` and ``file_sums`` for each file in ``files``, plus a grand total.

    The grand total row has a null ``file_name``. ``file_sums`` has one row per file with accepted
    lines. For other files, ``count_cols`` are filled with 0.
    """
    rejected_counts = (
        filter_rejected(parsed).groupBy("file_name").agg(count("*").alias("n_rejected"))
    )
    stats = files.select("file_name").distinct(), rejected_counts, file_sums
    stats = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stats)
    stats = materialize(stats, "files")
    sum_exprs = [F.sum(name).alias(name) for name in stats.columns[1:]]
    grand_total = stats.agg(lit(None).alias("file_name"), *sum_exprs)
    return (
        stats.groupBy("file_name")
        .agg(*sum_exprs)
        .union(grand_total)
        .fillna(0, ["n_rejected", *count_cols])
    )


def renumber_lines_per_file(df: DataFrame) -> DataFrame:
    """Offset ``line_id`` to start at 1 in each file, independent of the other files read."""
    first_ids = materialize_if_large(
        df.groupBy("file_name").agg(F.min("line_id").alias("first_id"))
    )
    line_number = col("line_id") - col("first_id") + 1
    return (
        lookup_join(df, first_ids, "file_name")
        .withColumn("line_id", line_number)
        .select(df.columns)
    )


def _normalize_paths(source: str | Sequence[str]) -> list[str]:
    if not source:
        raise ValueError("At least one input path is needed.")
    return [source] if isinstance(source, str) else list(source)


def _split_sorted_runs(paths: list[str]) -> list[list[str]]:
    """Split paths into strictly ascending runs, each of which can be read in a single scan."""
    runs = [paths[:1]]
    for previous, path in pairwise(paths):
        if path <= previous:
            runs.append([])
        runs[-1].append(path)
    return runs
