"""Tables updated incrementally from the rating stream. Rows are never dropped for arriving late."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelgrove.operators.partitioning import repartition_if_small
from reelgrove.operators.ratings import (
    RATING_KEY_COLUMNS,
    first_per_user,
    latest_rows,
    filter_valid_ratings,
)
from reelgrove.session import cached
from reelgrove.sources.incremental import IncrementalTable
from reelgrove.sources.lines import filter_accepted, filter_rejected
from reelgrove.sources.ratings import parse_ratings
from reelgrove.sources.tables import SCHEMAS
from reelgrove.streaming.feeds import StreamHandle, start_foreach_batch


def ingest_tables(spark: SparkSession, output: str) -> dict[str, IncrementalTable]:
    """Return the ``ratings`` and ``quarantine`` tables written by :func:`ingest_ratings`."""
    schemas = {
        "ratings": f"file_name string, {SCHEMAS['ratings']}",
        "quarantine": f"{SCHEMAS['rating_lines']}, reason string",
    }
    return {
        name: IncrementalTable(spark, f"{output}/{name}", schemas[name])
        for name in schemas
    }


def ingest_ratings(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamHandle:
    """Append valid rows to ``ratings`` and invalid lines, unchanged, to ``quarantine``."""
    tables = ingest_tables(lines.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            parse_ratings(repartition_if_small(batch_df, ["line_id", "line"]))
        ) as parsed:
            tables["ratings"].add(filter_accepted(parsed), batch_id)
            tables["quarantine"].add(filter_rejected(parsed), batch_id)

    return StreamHandle(
        start_foreach_batch(lines, output, process_batch, every), tables
    )


def build_ingest_report(ratings: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Compute per-file ingestion metrics from the two outputs of :func:`ingest_ratings`."""
    lines = ratings.unionByName(quarantine, allowMissingColumns=True)
    return lines.groupBy("file_name").agg(
        count("rating").alias("n_loaded"),
        count("reason").alias("n_rejected"),
        F.sum("rating").alias("rating_sum"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def latest_ratings_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table holding the latest rating per user and movie.

    The latest row has the highest ``ts`` (nulls sort lowest), with ties broken by ``line_id``.
    """
    deduplicate = partial(
        latest_rows, keys=RATING_KEY_COLUMNS, order_by=("ts", "line_id")
    )
    schema = "user_id bigint, movie_id bigint, rating double, ts bigint, line_id bigint"
    return IncrementalTable(spark, f"{output}/current", schema, deduplicate)


def track_current_ratings(
    ratings: DataFrame, output: str, every: str | None = None
) -> StreamHandle:
    """Upsert valid ratings into ``current``. Late-arriving older rows never replace newer ones."""
    table = latest_ratings_table(ratings.sparkSession, output)
    query = start_foreach_batch(filter_valid_ratings(ratings), output, table.add, every)
    return StreamHandle(query, {"current": table})


def holdout_table(spark: SparkSession, output: str, size: int = 10) -> IncrementalTable:
    """Return a table of each user's first ``size`` rows in input order, with ``user_position``."""
    schema = "user_id bigint, user_position int, line_id bigint, movie_id bigint, rating double"
    return IncrementalTable(
        spark, f"{output}/holdout", schema, partial(first_per_user, n=size)
    )


def track_user_holdout(
    ratings: DataFrame, output: str, size: int = 10, every: str | None = None
) -> StreamHandle:
    """Incrementally update the ``holdout`` table.

    If a user's holdout is full, a late-arriving row that is earlier in input order evicts their
    last row.
    """
    table = holdout_table(ratings.sparkSession, output, size)
    return StreamHandle(
        start_foreach_batch(ratings, output, table.add, every), {"holdout": table}
    )
