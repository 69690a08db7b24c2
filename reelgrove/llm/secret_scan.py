"""Secret detection and masking, without a shuffle.

Spark's built-in regex functions find plaintext secrets and encoded candidates. Only the candidates
are sent to a Python UDF, which reports those that decode to a well-formed key or token.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reelgrove.llm.columns import expand_struct, null_to_empty, named_struct
from reelgrove.llm.key_formats import ARMOURED_BLOCK, JWT_PATTERN, confirmed_kind
from reelgrove.llm.spans import find_matches, mask_spans

MIN_ASSIGNED_CHARS = 6

# Kinds of secret that are reported from a regex match, without decoding.
BASE_PATTERNS = {
    "assign": (
        r"(?i)(?:password|passwd|secret|token|api_?key)"
        r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}

# Matches an ASCII-armoured block, a JWT, HTTP Basic credentials, or any long base64 or hex string.
_CANDIDATE = "|".join(
    (
        ARMOURED_BLOCK,
        JWT_PATTERN,
        r"Basic [A-Za-z0-9+/]{8,}+={0,2}",
        r"[\w+/-]{60,}+={0,2}",
    )
)
# Any text with a candidate, access key or hex string matches one of these. Ordinary prose does not.
_ENCODED_PREFILTER = r"\S{20}"
_BASIC_AUTH_PREFILTER = "Basic "


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: code point offsets with ``kind`` and ``is_base``.

    Spans are sorted by start, then by kind with base kinds first. Spans of different kinds may
    overlap. An ``assign`` span includes the key name. Null or empty text has no spans. Texts are
    searched in full regardless of length. Duplicate rows and null ids get no special handling, and
    empty input returns no rows.
    """
    return _with_spans(docs, struct("doc_id")).select("row.doc_id", "spans")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Every row, with the secrets in ``text`` replaced by placeholders like ``[PRIVATE_KEY]``.

    A text without any stays as it is, also if it is null or empty. So do all other columns.
    """
    masked = col("row").withField("text", mask_spans(col("row.text"), col("spans")))
    return _with_spans(docs, struct("*")).select(expand_struct(masked))


def _with_spans(docs: DataFrame, row: Column) -> DataFrame:
    text = col("text")
    assignment_text = null_to_empty(when(text.contains("=") | text.contains(":"), text))
    encoded_text = null_to_empty(
        when(
            text.rlike(_ENCODED_PREFILTER) | text.contains(_BASIC_AUTH_PREFILTER), text
        )
    )
    prefiltered = docs.select(
        row.alias("row"),
        assignment_text.alias("assigning"),
        encoded_text.alias("encoded"),
    )

    candidates = find_matches(col("encoded"), _CANDIDATE)
    matches = named_struct(
        base=_base_spans(col("assigning"), col("encoded")),
        candidates=transform(
            candidates, lambda match: match.dropFields("before", "after")
        ),
    )
    kinds = arrow_udf(_validate_candidates, "array<string>")(col("candidates.value"))
    validated = prefiltered.select("row", expand_struct(matches)).withColumn(
        "kinds", kinds
    )

    candidate_spans = zip_with(
        "candidates", "kinds", lambda m, kind: _make_span(m, len(BASE_PATTERNS), kind)
    )
    spans = concat(
        "base", F.filter(candidate_spans, lambda span: span["kind"].isNotNull())
    )
    sorted_spans = transform(sort_array(spans), lambda span: span.dropFields("order"))
    return validated.select("row", expand_struct(named_struct(spans=sorted_spans)))


def _base_spans(assignment_text: Column, encoded_text: Column) -> Column:
    def is_long_enough(match: Column) -> Column:
        assigned_value = regexp_extract(match["value"], BASE_PATTERNS["assign"], 1)
        return length(assigned_value) >= MIN_ASSIGNED_CHARS

    def find_spans_of_kind(order: int, kind: str) -> Column:
        if kind == "assign":
            matches = F.filter(
                find_matches(assignment_text, BASE_PATTERNS[kind]), is_long_enough
            )
        else:
            matches = find_matches(encoded_text, BASE_PATTERNS[kind])
        return transform(matches, lambda match: _make_span(match, order, lit(kind)))

    return concat(
        *(find_spans_of_kind(order, kind) for order, kind in enumerate(BASE_PATTERNS))
    )


def _make_span(match: Column, order: int, kind: Column) -> Column:
    return named_struct(
        start=match["start"],
        order=lit(order),
        end=match["end"],
        kind=kind,
        is_base=lit(order < len(BASE_PATTERNS)),
    )


def _validate_candidates(candidates: pa.Array) -> pa.Array:
    kinds = [
        [confirmed_kind(value) for value in values] for values in candidates.to_pylist()
    ]
    return pa.array(kinds, pa.list_(pa.string()))
