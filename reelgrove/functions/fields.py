"""Strict parsing of raw text fields. Malformed fields become null."""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    inline,
    lit,
    replace,
    split,
    struct,
    when,
)

# Spark's casts also accept text such as " 7", "1f" and "NaN", so validate the format first.
# Possessive quantifiers keep matching linear-time on very long fields.
INTEGER = r"[+-]?[0-9]++"
NUMBER = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

UNKNOWN_MARKER = "?"


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign and no surrounding spaces."""
    return when(text.rlike(rf"\A{INTEGER}\z"), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(rf"\A{NUMBER}\z") & is_finite(value), value)


def strip_quotes(text: Column) -> Column:
    """Remove all double quotes, including embedded ones."""
    return replace(text, lit('"'), lit(""))


def impute_numbers(fields: Column, n_fields: int, fill_value: int = 0) -> Column:
    """Parse exactly ``n_fields`` tab-separated numbers into an array, imputing missing values.

    Each ``UNKNOWN_MARKER`` becomes ``fill_value``. Validating all fields with one regex is several
    times faster than validating each separately. Numbers that overflow a double become infinite;
    see :func:`all_finite`.
    """
    field_pattern = f"(?:{re.escape(UNKNOWN_MARKER)}|{NUMBER})"
    imputed = replace(fields, lit(UNKNOWN_MARKER), lit(str(fill_value)))
    is_valid = fields.rlike(
        rf"\A{field_pattern}(?:\t{field_pattern}){{{n_fields - 1}}}\z"
    )
    return when(is_valid, split(imputed, "\t").cast("array<double>"))


def all_finite(values: Column) -> Column:
    """Check that all values in an array are finite. Returns false for a null or empty array."""
    return (is_finite(array_min(values)) & is_finite(array_max(values))).eqNullSafe(
        True
    )


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It
    does not inline through a generator, so the columns are produced by a single-row generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(struct_col)))
