"""Word count queries over the text tables."""

from pyspark.sql import DataFrame, SparkSession

from reelgrove.operators import words
from reelgrove.plans import words as jobs
from reelgrove.queries.shared import new_output_path
from reelgrove.sources.tables import read_table

_WORDS = "string_split(rtrim(line, ' '), ' ')"
_HAS_WORDS = "(line = '' OR rtrim(line, ' ') <> '')"

TOKENS_SQL = f"""
SELECT line_id, generate_subscripts({_WORDS}, 1)::INT AS position, unnest({_WORDS}) AS word
FROM text_lines WHERE {_HAS_WORDS}
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize text lines into one row per word, with its position in the line."""
    return words.tokenize(read_table(spark, data_dir, "text_lines"))


WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word"


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across all text lines, save the counts and read them back."""
    lines = read_table(spark, data_dir, "text_lines")
    return jobs.word_count_job(spark, lines, new_output_path(spark)).tables["counts"]


MERGED_WORD_COUNTS_SQL = rf"""
WITH cut AS (SELECT string_split_regex(text, '\r\n|\n|\r') AS parts FROM documents),
lines AS (SELECT unnest(CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END) AS line FROM cut),
occurrences AS (
    SELECT word, true AS saved FROM ({TOKENS_SQL})
    UNION ALL SELECT unnest({_WORDS}), false FROM lines WHERE {_HAS_WORDS}
)
SELECT word, count(*) FILTER (saved) AS n_saved, count(*) FILTER (NOT saved) AS n_added,
       count(*) AS n
FROM occurrences GROUP BY word
"""


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save word counts for the text lines, then merge in the counts from the documents."""
    lines = read_table(spark, data_dir, "text_lines")
    saved_path = jobs.word_count_job(spark, lines, new_output_path(spark)).folder
    new_lines = words.explode_lines(read_table(spark, data_dir, "documents"))
    result = jobs.merge_word_counts_job(
        spark, saved_path, new_lines, new_output_path(spark)
    )
    return result.tables["counts"]


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words with a relative frequency of at least 0.1%, with estimated counts."""
    return words.find_frequent_words(read_table(spark, data_dir, "text_lines"))
