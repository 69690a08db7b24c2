"""Jobs that ingest raw files into typed tables.

Every loader writes invalid lines to ``quarantine``. In ``strict`` mode, an invalid line fails the
job and nothing is published.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelgrove.operators.classifier.features import (
    build_category_dictionary,
    count_rejection_reasons,
    flag_unseen_categories,
)
from reelgrove.operators.partitioning import repartition_if_small
from reelgrove.operators.ratings import (
    RATING_KEY_COLUMNS,
    latest_rows,
    filter_valid_ratings,
)
from reelgrove.plans.run import JobRun, publishing
from reelgrove.sources.catalogue import read_titles
from reelgrove.sources.incremental import IncrementalTable
from reelgrove.sources.lines import (
    LineSource,
    filter_accepted,
    drop_headers,
    renumber_lines_per_file,
    parse_lines,
    read_numbered_lines,
    filter_rejected,
)
from reelgrove.sources.pages import parse_page_lines, read_pages
from reelgrove.sources.ratings import parse_ratings, read_ratings
from reelgrove.sources.tables import N_NUMERIC, TableSource, as_table

# Rating sources in ascending order of precedence, used to break timestamp ties.
RATING_SOURCES = ("ratings", "rating_lines")


def load_ratings_job(
    spark: SparkSession, files: LineSource, output: str, strict: bool = False
) -> JobRun:
    """Parse rating files and publish the valid records as the ``ratings`` table."""
    with publishing(spark, output) as run:
        run.write("ratings", read_ratings(spark, files, run.path("quarantine"), strict))
    return run


def check_ratings_job(spark: SparkSession, files: LineSource, output: str) -> JobRun:
    """Publish rating lines that would fail a strict job, with their reasons, as ``rejected``."""
    with publishing(spark, output) as run:
        run.write(
            "rejected",
            filter_rejected(
                parse_ratings(repartition_if_small(read_numbered_lines(spark, files)))
            ),
        )
    return run


def load_catalogue_job(
    spark: SparkSession,
    files: LineSource,
    output: str,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> JobRun:
    """Parse a catalogue file and publish one title per movie as the ``titles`` table."""
    with publishing(spark, output) as run:
        run.write(
            "titles",
            read_titles(spark, files, run.path("quarantine"), strict, encoding),
        )
    return run


def load_pages_job(
    spark: SparkSession,
    files: LineSource,
    output: str,
    labeled: bool,
    strict: bool = False,
    n_numeric: int = N_NUMERIC,
) -> JobRun:
    """Parse page files and publish the valid records, cleaned and typed, as the ``pages`` table."""
    with publishing(spark, output) as run:
        pages = read_pages(
            spark, files, labeled, run.path("quarantine"), strict, n_numeric
        )
        run.write("pages", pages)
    return run


def check_pages_job(
    spark: SparkSession,
    labeled: LineSource,
    unlabeled: LineSource,
    output: str,
    n_numeric: int = N_NUMERIC,
) -> JobRun:
    """Publish per-file counts of lines that would fail training or scoring as ``files``."""

    def validate_lines(files: LineSource, has_labels: bool) -> DataFrame:
        unused_columns = ("line", "url", "measures", "label")
        parser = partial(parse_page_lines, labeled=has_labels, n_numeric=n_numeric)
        return parse_lines(
            spark, files, lambda lines: parser(lines).drop(*unused_columns)
        )

    training_df = validate_lines(labeled, True)
    scoring_df = validate_lines(unlabeled, False)
    dictionary = build_category_dictionary(filter_accepted(drop_headers(training_df)))
    lines = training_df.union(scoring_df)
    flagged_df = flag_unseen_categories(drop_headers(lines), dictionary)
    with publishing(spark, output) as run:
        run.write("files", count_rejection_reasons(lines, flagged_df))
    return run


def current_ratings_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the incremental table holding the latest rating for each user and movie.

    Deduplication keeps the highest ``ts`` (nulls lowest), breaking ties by the highest
    ``source_rank``, ``path`` and ``line_id``, in that order. Rows from tables have a null path, and
    rows from files are numbered per file. Merges are therefore order-independent and idempotent.
    """
    return IncrementalTable(
        spark,
        path,
        "user_id bigint, movie_id bigint, rating double, ts bigint, source string, "
        "source_rank int, path string, line_id bigint",
        partial(
            latest_rows,
            keys=RATING_KEY_COLUMNS,
            order_by=("ts", "source_rank", "path", "line_id"),
        ),
    )


def upsert_ratings_job(
    spark: SparkSession,
    table: str,
    log: TableSource | None = None,
    files: LineSource | None = None,
    strict: bool = False,
) -> JobRun:
    """Upsert a rating log, rating files or both into :func:`current_ratings_table`.

    Each merge is atomic, so an interrupted merge leaves the table intact and can be retried.
    """
    target_table = current_ratings_table(spark, table)

    def upsert(df: DataFrame, source: str, is_table: bool) -> None:
        path = lit(None).cast("string") if is_table else col("file_name")
        lineage = {
            "source": lit(source),
            "source_rank": lit(RATING_SOURCES.index(source)),
        }
        df = df if is_table else renumber_lines_per_file(df)
        target_table.add(df.withColumns({**lineage, "path": path}))

    with publishing(spark, f"{table}/merges") as run:
        if log is not None:
            upsert(
                filter_valid_ratings(as_table(spark, log, "ratings")),
                "ratings",
                is_table=True,
            )
        if files is not None:
            ratings_df = read_ratings(spark, files, run.path("quarantine"), strict)
            upsert(ratings_df, "rating_lines", is_table=isinstance(files, DataFrame))
        target_table.compact_if_due()
        run.tables["current"] = target_table.read()
    return run
