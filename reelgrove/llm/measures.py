"""Counts that describe a text, computed inside its row with built-in functions."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from reelgrove.llm.columns import (
    WORD_PATTERN,
    eval_once,
    null_to_empty,
    named_struct,
    window_hashes,
    map_sliding_windows,
    split_words,
)

REPEAT_WINDOW_WORDS = 8
DIVERSITY_BLOCK_WORDS = 40


class TextParts(NamedTuple):
    """A text, its words, and those of its lines that have a word."""

    text: Column
    words: Column
    lines: Column


def _count_chars(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _match_counter(pattern: str) -> Callable[[TextParts], Column]:
    return lambda parts: regexp_count(parts.text, lit(pattern))


def _matching_line_counter(pattern: str) -> Callable[[TextParts], Column]:
    return lambda parts: size(F.filter(parts.lines, lambda line: line.rlike(pattern)))


def _line_ending_counter(ending: str) -> Callable[[TextParts], Column]:
    def has_ending(line: Column) -> Column:
        return substring_index(rtrim(line), " ", -1).rlike(f"{ending}$")

    return lambda parts: size(F.filter(parts.lines, has_ending))


def _count_consecutive_repeats(parts: TextParts) -> Column:
    """Words equal to the one before them."""
    return size(
        F.filter(parts.words, lambda word, at: word == get(parts.words, at - 1))
    )


def _count_distinct_words_by_block(parts: TextParts) -> Column:
    """Distinct words, counted block by block so that their share does not fall with length."""
    width = DIVERSITY_BLOCK_WORDS

    def add_block(total: Column, first: Column) -> Column:
        return total + size(array_distinct(F.slice(parts.words, first + 1, width)))

    return aggregate(sequence(lit(0), size(parts.words), lit(width)), lit(0), add_block)


def _count_repeated_ngram_words(parts: TextParts) -> Column:
    """Words inside a window that occurs twice or more, the first occurrence included."""
    width = REPEAT_WINDOW_WORDS

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step)["words"] for step in (-1, 1))
            return (window["words"] == before) | (window["words"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        own = transform(
            starts, lambda s, at: least(get(starts, at + 1) - s, lit(width))
        )
        return aggregate(own, lit(0), lambda total, words: total + words)

    windows = map_sliding_windows(
        parts.words, width, lambda words: concat_ws(" ", words)
    )
    ordered = sort_array(
        transform(windows, lambda words, at: named_struct(words=words, start=at))
    )
    # Equal windows have equal hashes, so most texts are cleared without comparing any words.
    hashes = window_hashes(parts.words, width)
    may_repeat = eval_once(
        lambda hashes: size(array_distinct(hashes)) < size(hashes), hashes
    )
    return when(
        may_repeat, eval_once(covered, eval_once(repeated_starts, ordered))
    ).otherwise(0)


MEASURES: dict[str, Callable[[TextParts], Column]] = {
    "n_words": lambda parts: size(parts.words),
    "word_chars": lambda parts: _count_chars(parts.words),
    "n_fresh_words": _count_distinct_words_by_block,
    "n_stutters": _count_consecutive_repeats,
    "n_repeat_words": _count_repeated_ngram_words,
    "n_symbols": _match_counter(r"[#*$%&|<>]"),
    "n_exclamations": _match_counter("[!?]"),
    "n_capitals": _match_counter(r"\p{Lu}"),
    "n_digits": _match_counter("[0-9]"),
    "n_lines": lambda parts: size(parts.lines),
    "n_dup_lines": lambda parts: size(parts.lines) - size(array_distinct(parts.lines)),
    "line_chars": lambda parts: _count_chars(parts.lines),
    "dup_line_chars": lambda parts: _count_chars(parts.lines)
    - _count_chars(array_distinct(parts.lines)),
    "n_bullet_lines": _matching_line_counter(r"^\s*+[-*•‣◦]\s"),
    "n_sentence_lines": _line_ending_counter(r"""[.!?。]["')”]?"""),
    "n_ellipsis_lines": _line_ending_counter(r"(\.\.\.|…)"),
}


def compute_measures(text: Column, names: Iterable[str] = MEASURES) -> Column:
    """A struct of the named ``MEASURES`` of a whole text. All are 0 for a null or empty one."""

    def count(*parts: Column) -> Column:
        return named_struct(
            **{name: MEASURES[name](TextParts(*parts)).cast("bigint") for name in names}
        )

    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return eval_once(count, text, split_words(text), lines)
