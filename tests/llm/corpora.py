"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelgrove.sources.tables import create_local_df

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = (
    "key row copy size copies spans score data count fingerprint shard n_words".split()
)

_VOCABULARY = list(
    map("".join, product("bdfgklmn", ("a", "ei", "o", "ü"), ("n", "st", "rel")))
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, with eight words per line."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, k=n_words)
    lines = (" ".join(words[start : start + 8]) for start in range(0, n_words, 8))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def docs_from_texts(spark: SparkSession, texts, source: str = "web") -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return docs_from_rows(
        spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def docs_from_rows(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, source)`` rows."""
    return create_local_df(spark, rows, "doc_id bigint, text string, source string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's intermediate or result columns."""
    return docs.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


# Nulls in every column, empty and very long texts, duplicate ids and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "web"),
    (4, "One", "books"),
    (5, "\ufeff😀 Ünï\u00a0code\u2003stays\x1cwhole\x85here ann@example.org 😀", "书"),
    (6, generate_text(6, 40_000), "books"),
    (7, generate_text(7, 120), "web"),
    (7, generate_text(7, 120), "web"),
    (7, generate_text(8, 120), None),
    (None, generate_text(9, 120), "web"),
    (None, generate_text(10, 120), "books"),
    (-(2**63), generate_text(11, 90), "web"),
    (2**63 - 1, generate_text(11, 90), "web"),
]
