"""Finding, merging and cutting out stretches of text with built-in functions.

A span is a struct with ``start``, counted from 0, and an exclusive ``end``. Every function takes
time close to the length of the text, however many spans it has.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring,
    transform,
    upper,
    when,
)

from reelgrove.llm.columns import eval_once, named_struct, prefix_scan

_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTES_PER_CODE_POINT = 4
# The decoder swallows one leading byte order mark, so each piece is given one to lose.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty text.

    Each is a span in code points, with its ``value`` and the text ``before`` and ``after`` it as
    far as the neighbouring matches.
    """

    def locate(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            prefix_scan(steps, operator.add),
            lambda end, at: named_struct(
                start=end - length(values[at]),
                end=end,
                value=values[at],
                before=gaps[at],
                after=gaps[at + 1],
            ),
        )

    def locate_if_any(values: Column) -> Column:
        located = eval_once(locate, values, split(text, pattern))
        return when(size(values) > 0, located).otherwise(array())

    return eval_once(locate_if_any, regexp_extract_all(text, lit(pattern), 0))


def merge_spans(spans: Column) -> Column:
    """Join spans, sorted by start, that overlap or touch. Other fields are those of the first."""

    def merge(spans: Column, reach: Column) -> Column:
        def widened(firsts: Column) -> Column:
            def end_of(run: Column) -> Column:
                return reach[coalesce(get(firsts, run + 1), size(spans)) - 1]

            return transform(
                firsts, lambda at, run: spans[at].withField("end", end_of(run))
            )

        def opens_run(at: Column) -> Column:
            return spans[at]["start"] > coalesce(get(reach, at - 1), lit(-1))

        return eval_once(
            widened, F.filter(transform(spans, lambda _, at: at), opens_run)
        )

    return eval_once(
        lambda spans: eval_once(merge, spans, prefix_scan(spans["end"], greatest)),
        spans,
    )


def remove_byte_spans(data: Column, merged: Column) -> Column:
    """The bytes that no span covers. The spans count bytes and come from :func:`merge_spans`."""
    pieces = _map_gaps(data, merged, 1, lambda gap, _: gap.cast("string"))
    return array_join(pieces, "").cast("binary")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans, sorted by start, by their ``kind`` in brackets, such as ``[EMAIL]``.

    Spans that overlap or touch get one placeholder. A text without spans stays as it is.
    """

    def gap_and_placeholder(gap: Column, span: Column) -> Column:
        kept = decode(concat(lit(_BYTE_ORDER_MARK), gap), _FIXED_WIDTH_ENCODING)
        return concat_ws("", kept, concat(lit("["), upper(span["kind"]), lit("]")))

    def mask(spans: Column) -> Column:
        # With a fixed width, a code point is found without reading all before it.
        data = encode(make_valid_utf8(text), _FIXED_WIDTH_ENCODING)
        pieces = _map_gaps(
            data, merge_spans(spans), _BYTES_PER_CODE_POINT, gap_and_placeholder
        )
        return when(size(spans) > 0, array_join(pieces, "")).otherwise(text)

    return eval_once(mask, spans)


def format_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    items = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(items, ",")


def _map_gaps(
    data: Column, merged: Column, unit: int, body: Callable[[Column, Column], Column]
) -> Column:
    """``body`` of each stretch between spans and of the span after it, which is null at the end."""

    def cut(data: Column, merged: Column) -> Column:
        def gap_before(at: Column) -> Column:
            span = get(merged, at)
            start = coalesce(get(merged, at - 1)["end"] * unit, lit(0))
            end = coalesce(span["start"] * unit, length(data))
            return body(substring(data, start + 1, end - start), span)

        return transform(sequence(lit(0), size(merged)), gap_before)

    return eval_once(cut, data, merged)
