"""Scaled MinHash (FracMinHash) document sketches, using only built-in functions and no shuffle.

A sketch contains every shingle hash in the lowest fraction of the hash range. Whether a shingle is
sampled does not depend on its document. As a result, sketches grow with text length and can be
merged, and their overlap estimates the containment of a short text in a text of any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    col,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from reelgrove.llm.columns import (
    expand_struct,
    eval_once,
    null_to_empty,
    named_struct,
    safe_ratio,
    window_hashes,
    split_words,
)

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8

_MAX_HASH = 2**63 - 1


def sketch_documents(
    docs: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add or replace the ``sketch`` column by applying :func:`compute_sketch` to ``text``.

    Duplicate rows and null ids get no special handling. Empty input produces no rows.
    """
    sketch = compute_sketch(col("text"), fraction, shingle_words)
    return docs.drop("sketch").select("*", expand_struct(named_struct(sketch=sketch)))


def compute_sketch(
    text: Column, fraction: float = SAMPLE_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct shingle hashes in the lowest ``fraction`` of the hash range.

    Text shorter than a shingle counts as one shingle. If no hash falls in the sampled range, the
    minimum hash is kept so that short texts remain distinguishable. The sketch is empty only for
    text with no words, such as null or empty text.
    """
    hashes = window_hashes(split_words(null_to_empty(text)), shingle_words)
    return _sample_hashes(
        transform(hashes, lambda value: value.bitwiseAND(_MAX_HASH)), fraction
    )


def merge_sketches(sketches: Column, fraction: float = SAMPLE_FRACTION) -> Column:
    """Merge an array of sketches into a sketch of the union of their shingles.

    Passing a smaller ``fraction`` than the original downsamples them without rereading the text.
    """
    return _sample_hashes(flatten(sketches), fraction)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 for equal sketches, and 0 if exactly one is empty.
    """
    n_shared = size(array_intersect(query, reference))
    return when(query == reference, 1.0).otherwise(safe_ratio(n_shared, size(query)))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 for equal sketches."""
    n_shared = size(array_intersect(left, right))
    n_union = size(array_union(left, right))
    return when(left == right, 1.0).otherwise(safe_ratio(n_shared, n_union))


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return array_join(transform(sketch, lambda value: F.hex(value)), ",")


def _sample_hashes(hashes: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The kept fraction must be above 0 and at most 1, not {fraction}."
        )

    def filter_hashes(hashes: Column) -> Column:
        cutoff = greatest(lit(int(fraction * (_MAX_HASH + 1)) - 1), array_min(hashes))
        return eval_once(
            lambda cutoff: F.filter(hashes, lambda value: value <= cutoff), cutoff
        )

    return sort_array(array_distinct(eval_once(filter_hashes, hashes)))
