"""Reusable column expressions for processing document text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# On the JVM, \S matches anything except space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"
KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def eval_once(func: Callable[..., Column], *values: Column) -> Column:
    """Return ``func(*values)``, evaluating each value only once per row.

    Spark does not eliminate common subexpressions inside higher-order functions, so a value would
    otherwise be recomputed for every element that references it.
    """
    names = [f"value{i}" for i in range(len(values))]
    bindings = array(named_struct(**dict(zip(names, values))))
    return transform(bindings, lambda row: func(*(row[name] for name in names)))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns without downstream filters re-evaluating it."""
    return inline(array(struct_col))


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split text into whitespace-delimited words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def safe_ratio(count: Column, total: Column) -> Column:
    """Return ``count / total``, clamping ``total`` to at least 1 so that 0 / 0 is 0."""
    return count / greatest(total, lit(1))


def document_key(*content_cols: Column | str) -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    # Match the stored key type exactly, so joins need no cast and can reuse an earlier shuffle.
    return struct("doc_id", xxhash64("doc_id", *content_cols)).cast(KEY_TYPE)


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` items.

    A shorter array yields one partial window, and an empty array yields no windows.
    """

    def map_windows(items: Column) -> Column:
        first_items = F.slice(
            items, 1, greatest(size(items) - (window_size - 1), lit(1))
        )
        return transform(
            first_items, lambda _, i: func(F.slice(items, i + 1, window_size))
        )

    return eval_once(map_windows, items)


def window_hashes(words: Column, n: int) -> Column:
    """Compute a 64-bit hash of each word n-gram, hashing each word's characters only once."""
    return map_sliding_windows(
        transform(words, lambda word: xxhash64(word)), n, xxhash64
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles on each pass, so this takes O(n log n) steps where appending takes O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), values, scan_step
        )

    return eval_once(scan, values)
