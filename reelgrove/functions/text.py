"""Column expressions for splitting text into lines and words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    regexp_replace,
    replace,
    rtrim,
    split,
    when,
)


def split_words(line: Column) -> Column:
    """Split on single spaces, keeping leading and interior empty tokens but not trailing ones.

    An empty line yields one empty token, and a line of only spaces yields no tokens.
    """
    trimmed = rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return when(only_spaces, array().cast("array<string>")).otherwise(
        split(trimmed, " ")
    )


def split_lines(text: Column) -> Column:
    """Split on CRLF, LF or CR, ignoring one trailing line break. Returns null for empty text."""
    line_feed = lit("\n")
    normalized = replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed)
    return when(text != "", split(regexp_replace(normalized, r"\n\z", ""), "\n"))
