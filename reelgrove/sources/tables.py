"""Fixed schemas and readers for the standard Parquet tables.

Wherever it appears, ``line_id`` is unique, non-null and increases in input order.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Default number of numeric features per page.
N_NUMERIC = 22


def measure_names(n_numeric: int = N_NUMERIC) -> tuple[str, ...]:
    """Return the column names of a page's numeric features."""
    return tuple(f"f{i}" for i in range(n_numeric))


def page_schema(labeled: bool, n_numeric: int = N_NUMERIC) -> str:
    """Return the DDL schema for a table of raw page fields."""
    fields = ["url", "page_ref", "body", "category", *measure_names(n_numeric)]
    return "line_id bigint, " + ", ".join(
        f"{name} string" for name in fields + ["label"] * labeled
    )


MEASURES = measure_names()

_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ratings": "line_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    "rating_lines": _LINES_SCHEMA,
    "movies": "line_id bigint, movie_id bigint, title string",
    "movie_lines": "line_id bigint, line string",
    "rec_requests": (
        "request_id bigint, requested_at timestamp_ntz, choice string, "
        "user_id bigint, movie_id bigint"
    ),
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "labeled_pages": page_schema(labeled=True),
    "unlabeled_pages": page_schema(labeled=False),
    "page_lines": _LINES_SCHEMA,
    "tree_nodes": (
        "tree_no bigint, node_no bigint, is_leaf boolean, feature string, threshold double, "
        "node_class int, node_score double"
    ),
    "text_lines": _LINES_SCHEMA,
    "documents": "doc_id bigint, text string",
}

TableSource = DataFrame | str


def is_text_source(spark: SparkSession, source: TableSource | Sequence[str]) -> bool:
    """Return whether ``source`` is a list of paths, or a single path with no Parquet files."""
    if not isinstance(source, str):
        return not isinstance(source, DataFrame)
    paths = [source.rstrip("/"), *spark.read.text(source).inputFiles()]
    return not any(path.endswith(".parquet") for path in paths)


def as_table(spark: SparkSession, source: TableSource, table_name: str) -> DataFrame:
    """Return a DataFrame unchanged, or read a Parquet path with the schema of ``table_name``."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(SCHEMAS[table_name]).parquet(source)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the standard table ``table_name`` from ``data_dir``."""
    return as_table(spark, f"{data_dir}/{table_name}.parquet", table_name)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, with size statistics known to the planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
