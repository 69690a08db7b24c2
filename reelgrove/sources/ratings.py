"""Rating files: headerless, unquoted TSV of user ID, movie ID, rating and Unix time in seconds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    size,
    split,
    substring_index,
    when,
)

from reelgrove.functions.fields import with_columns_once, to_integer, to_number
from reelgrove.sources.lines import (
    LineSource,
    parse_lines,
    quarantine_rejected,
    clear_accepted_lines,
)
from reelgrove.sources.tables import TableSource, as_table, is_text_source

FIELD_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
}


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each line into four typed columns, setting a rejection ``reason`` on invalid lines.

    A missing or malformed timestamp becomes null and does not invalidate the row. Extra fields are
    ignored.
    """
    fields = col("fields")
    parsed = with_columns_once(
        lines.withColumn("fields", split("line", "\t", len(FIELD_TYPES) + 1)),
        user_id=to_integer(get(fields, 0)),
        movie_id=to_integer(get(fields, 1)),
        rating=to_number(get(fields, 2)),
        ts=to_integer(get(fields, 3)),
        n_fields=size(fields),
    )
    reason = (
        when(col("n_fields") < 3, "too_few_fields")
        .when(col("user_id").isNull(), "bad_user")
        .when(col("movie_id").isNull(), "bad_movie")
        .when(col("rating").isNull(), "bad_rating")
    )
    return clear_accepted_lines(parsed.withColumn("reason", reason)).drop(
        "fields", "n_fields"
    )


def read_ratings(
    spark: SparkSession, source: LineSource, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Read rating files as typed rows, quarantining invalid lines."""
    return quarantine_rejected(
        parse_lines(spark, source, parse_ratings), quarantine_path, strict
    )


def format_rating_line() -> Column:
    """Format a row as a TSV line. Nulls become empty fields and integer ratings omit ``.0``."""
    fields = {name: col(name).cast("string") for name in FIELD_TYPES}
    rating_str = fields["rating"]
    integer_part = substring_index(rating_str, ".", 1)
    fields["rating"] = when(rating_str.endswith(".0"), integer_part).otherwise(
        rating_str
    )
    return concat_ws("\t", *(coalesce(field, lit("")) for field in fields.values()))


def with_exported_fields(lines: DataFrame) -> DataFrame:
    """Parse lines from :func:`format_rating_line`, restoring nulls and non-finite ratings."""
    typed_cols = {
        name: nullif(col("fields")[index], lit("")).cast(data_type)
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    }
    split_lines = lines.withColumn("fields", split("line", "\t"))
    return split_lines.withColumns(typed_cols).drop("fields", "line")


def read_exported_ratings(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read files written with :func:`format_rating_line`, preserving file order and nulls."""
    return parse_lines(spark, source, with_exported_fields).drop("file_name")


def load_rating_log(
    spark: SparkSession, source: TableSource, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Load ratings from a DataFrame, a Parquet table or text files (via :func:`read_ratings`)."""
    if is_text_source(spark, source):
        return read_ratings(spark, source, quarantine_path, strict).drop("file_name")
    return as_table(spark, source, "ratings")
