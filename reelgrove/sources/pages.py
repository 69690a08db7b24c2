"""Read and parse crawled pages from raw files or tables of raw fields.

Each page has a URL, a crawler ID, a body, a category, ``n_numeric`` numeric features (``measures``)
and, if labeled, a label. Parsing strips all double quotes and imputes ``?`` feature values as 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    get,
    lit,
    size,
    split,
    struct,
    to_json,
    when,
)

from reelgrove.functions.fields import (
    all_finite,
    with_columns_once,
    impute_numbers,
    strip_quotes,
)
from reelgrove.operators.partitioning import repartition_if_small
from reelgrove.sources.lines import (
    LineSource,
    filter_accepted,
    drop_headers,
    parse_lines,
    read_numbered_lines,
    quarantine_rejected,
    clear_accepted_lines,
)
from reelgrove.sources.tables import (
    N_NUMERIC,
    is_text_source,
    measure_names,
    page_schema,
)

LABELED_FILE_PREFIX = "labeled"

# Zero-based field indices within a line. The label, if any, follows the last numeric feature.
URL_FIELD = 0
CATEGORY_FIELD = 3
FIRST_MEASURE_FIELD = 4


def split_page_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into labeled and unlabeled DataFrames by file name prefix."""
    is_labeled = col("file_name").startswith(LABELED_FILE_PREFIX)
    return lines.filter(is_labeled), lines.filter(~is_labeled)


def parse_page_lines(
    lines: DataFrame, labeled: bool, n_numeric: int = N_NUMERIC
) -> DataFrame:
    """Parse each line into typed columns, setting a rejection ``reason`` on invalid lines.

    Lines are split on every tab, even inside quotes.
    """
    fields = col("fields")
    label_index = FIRST_MEASURE_FIELD + n_numeric
    split_lines = lines.withColumn("fields", split(strip_quotes("line"), "\t"))
    return _with_page_fields(
        split_lines,
        n_numeric,
        has_width=size(fields) == label_index + labeled,
        url=get(fields, URL_FIELD),
        category=get(fields, CATEGORY_FIELD),
        measures=array_join(F.slice(fields, FIRST_MEASURE_FIELD + 1, n_numeric), "\t"),
        label=get(fields, label_index) if labeled else None,
    ).drop("fields")


def parse_page_table(pages: DataFrame, n_numeric: int = N_NUMERIC) -> DataFrame:
    """Parse a table of raw fields like :func:`parse_page_lines`; ``line`` is the row as JSON."""
    labeled = "label" in pages.columns
    measures = array(*measure_names(n_numeric))
    parsed = _with_page_fields(
        repartition_if_small(pages).withColumn("raw", struct("*")),
        n_numeric,
        has_width=lit(True),
        url=strip_quotes(col("url")),
        category=strip_quotes(col("category")),
        measures=strip_quotes(array_join(measures, "\t", null_replacement="")),
        label=strip_quotes(col("label")) if labeled else None,
    )
    typed_cols = ["url", "category", "measures"] + ["label"] * labeled
    return parsed.select("line_id", to_json("raw").alias("line"), *typed_cols, "reason")


def load_parsed_pages(
    spark: SparkSession, source: LineSource, labeled: bool, n_numeric: int = N_NUMERIC
) -> DataFrame:
    """Load and parse pages from text files, a table of lines or a table of raw fields."""
    if not is_text_source(spark, source):
        if isinstance(source, str):
            source = spark.read.schema(page_schema(labeled, n_numeric)).parquet(source)
        if "line" not in source.columns:
            return parse_page_table(source, n_numeric)
    lines = repartition_if_small(drop_headers(read_numbered_lines(spark, source)))
    return parse_page_lines(lines, labeled, n_numeric)


def parse_page_files(
    spark: SparkSession, source: LineSource, labeled: bool, n_numeric: int = N_NUMERIC
) -> DataFrame:
    """Parse each line of the page files once, including headers, and materialize the result."""

    def parser(lines: DataFrame) -> DataFrame:
        return clear_accepted_lines(parse_page_lines(lines, labeled, n_numeric))

    return parse_lines(spark, source, parser)


def parse_valid_pages(pages: DataFrame) -> DataFrame:
    """Parse a table of raw fields and return only the valid rows."""
    return filter_accepted(parse_page_table(pages))


def read_pages(
    spark: SparkSession,
    source: LineSource,
    labeled: bool,
    quarantine_path: str,
    strict: bool = False,
    n_numeric: int = N_NUMERIC,
) -> DataFrame:
    """Read page files as typed rows, skipping headers and quarantining invalid lines."""
    parsed = parse_page_files(spark, source, labeled, n_numeric)
    return quarantine_rejected(drop_headers(parsed), quarantine_path, strict)


def _with_page_fields(
    df: DataFrame,
    n_numeric: int,
    has_width: Column,
    url: Column,
    category: Column,
    measures: Column,
    label: Column | None,
) -> DataFrame:
    if n_numeric < 1:
        raise ValueError("A page has at least one measure.")
    typed_cols = {
        "has_width": has_width,
        "category": category,
        "measures": impute_numbers(measures, n_numeric),
    }
    reason = (
        when(~col("has_width"), "bad_width")
        .when(col("category").isNull(), "no_category")
        .when(~all_finite(col("measures")), "bad_measure")
    )
    if label is not None:
        typed_cols["label"] = when(label == "0", 0).when(label == "1", 1)
        reason = reason.when(col("label").isNull(), "bad_label")
    parsed = with_columns_once(df.withColumn("url", url), **typed_cols)
    return parsed.withColumn("reason", reason).drop("has_width")
