"""PII detection and masking using only built-in functions, without a shuffle.

A regex finds candidate spans, a validator such as the Luhn or mod-97 checksum filters them, and
context words around each span raise or lower its score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    transform,
    when,
)

from reelgrove.llm.columns import expand_struct, eval_once, null_to_empty, named_struct
from reelgrove.llm.spans import find_matches, mask_spans

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.3
CHARS_BEFORE, CHARS_AFTER = 40, 20

# Positive words raise the score of a nearby match of that kind. Negative words precede non-PII numbers.
POSITIVE_CONTEXT_WORDS = {
    "email": ("contact", "e-mail", "email", "mailto"),
    "ip": ("address", "client", "host", "ip", "login"),
    "card": ("amex", "card", "credit", "debit", "mastercard", "payment", "visa"),
    "phone": ("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    "iban": ("account", "bank", "iban", "transfer"),
    "ssn": ("social security", "ssn", "taxpayer"),
}
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Countries whose IBANs end in a full group of four characters, keyed by IBAN length (ISO 13616).
# Only the length distinguishes the last group from a short word or number that follows the IBAN.
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}


def passes_luhn(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    digits = split(reverse(_extract_digits(value)), "")
    total = aggregate(transform(digits, weight_digit), lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(value)).between(14, 19), total % 10 == 0
    ).otherwise(False)


def passes_mod97(value: Column) -> Column:
    """Check that an IBAN has valid mod-97 check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return (length(rotated) >= 15) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _has_eight_groups(value: Column) -> Column:
    """Check that an IPv6 address has eight groups, or fewer with exactly one ``::``."""
    n_groups = size(split(value, ":+"))
    n_double_colons = regexp_count(value, lit("::"))
    return n_double_colons == (n_groups < 8).cast("int")


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """The pattern, initial score and validator for one format of one kind of PII.

    ``cue`` is a cheap prefilter regex that must match every text that ``pattern`` matches.
    Validated matches of a base recognizer are reported regardless of their score.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = isnotnull
    is_base: bool = False
    cue: str = "[0-9]"


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
_INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Fixed-format patterns also match a number that is directly adjacent to another number.
_CARD_GROUPS = r"[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})"
_GROUPED_CARD = rf"(?<![0-9])(?:[0-9]{{15,16}}|{_CARD_GROUPS})(?![0-9])"
_GROUPED_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
_IBAN_GROUP = r"(?: [A-Z0-9]{4})"
_ACCOUNT_LAYOUTS = (
    *(
        rf"(?<=(?:{codes})..){_IBAN_GROUP}{{{n // 4 - 1}}}"
        for n, codes in FULL_GROUP_IBANS.items()
    ),
    rf"{_IBAN_GROUP}{{2,7}}(?: [A-Z0-9]{{1,3}})?",
    r"[A-Z0-9]{11,30}",
)
_IBAN = rf"\b[A-Z]{{2}}[0-9]{{2}}(?:{'|'.join(_ACCOUNT_LAYOUTS)})\b"
# The first group must be that of a global unicast, unique local or link-local address.
_IPV6_START = r"(?<![\w:])(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)"
_IPV6 = rf"(?i){_IPV6_START}(?:::?[0-9a-f]{{1,4}}){{2,7}}+(?!:{{0,2}}\w)"
_SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

RECOGNIZERS = (
    Recognizer("email", _EMAIL, 0.9, is_base=True, cue="@"),
    Recognizer("ip", _IP, 0.6, _has_valid_octets, is_base=True),
    Recognizer("card", _DIGIT_RUN, 0.7, passes_luhn, is_base=True),
    Recognizer("phone", _INTERNATIONAL_PHONE, 0.7, _has_phone_length, is_base=True),
    Recognizer("ip", _IPV6, 0.9, _has_eight_groups, cue=":"),
    Recognizer("card", _GROUPED_CARD, 0.7, passes_luhn),
    Recognizer("phone", rf"\+[0-9]{{1,3}}[ .-]?{_GROUPED_PHONE}", 0.7),
    Recognizer("phone", rf"(?<![0-9]){_GROUPED_PHONE}", 0.4),
    Recognizer("iban", _IBAN, 0.9, passes_mod97),
    Recognizer("ssn", _SSN, 0.4, _is_valid_ssn),
)


def find_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see :func:`pii_spans`) for every row.

    Null or empty text has no spans. Texts are searched in full regardless of length. Duplicate rows
    and null ids get no special handling, and empty input returns no rows.
    """
    spans = pii_spans(col("text"), min_score, recognizers)
    return docs.select("doc_id", expand_struct(named_struct(spans=spans)))


def mask_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, keeping every row.

    Text without PII, including null or empty text, is unchanged, as are all other columns.
    """
    text = col("text")
    return docs.withColumn(
        "text", mask_spans(text, pii_spans(text, min_score, recognizers))
    )


def pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return PII spans as code point offsets with ``kind``, ``score`` and ``is_base``.

    Spans are sorted by start, then by the order in which kinds first appear in ``recognizers``.
    Spans of different kinds may overlap.
    """
    kinds = list(dict.fromkeys(recognizer.kind for recognizer in recognizers))
    prefilters = list(dict.fromkeys(recognizer.cue for recognizer in recognizers))

    def find_all_spans(*prefiltered_texts: Column) -> Column:
        def find_spans_of_kind(kind: str) -> Column:
            span_arrays = [
                _recognize(
                    prefiltered_texts[prefilters.index(rec.cue)],
                    rec,
                    kinds.index(kind),
                    min_score,
                )
                for rec in recognizers
                if rec.kind == kind
            ]
            return eval_once(_drop_nested_spans, sort_array(concat(*span_arrays)))

        spans = sort_array(concat(*map(find_spans_of_kind, kinds)))
        return transform(spans, lambda span: span.dropFields("order"))

    return eval_once(
        find_all_spans,
        *(null_to_empty(when(text.rlike(regex), text)) for regex in prefilters),
    )


def _recognize(
    text: Column, recognizer: Recognizer, kind_index: int, min_score: float
) -> Column:
    def to_span(match: Column) -> Column:
        is_base = lit(recognizer.is_base)
        return named_struct(
            start=match["start"],
            order=named_struct(kind=lit(kind_index), is_added=~is_base),
            end=match["end"],
            kind=lit(recognizer.kind),
            score=_score(match, recognizer),
            is_base=is_base,
        )

    matches = find_matches(text, recognizer.pattern)
    valid_matches = F.filter(matches, lambda match: recognizer.confirm(match["value"]))
    spans = transform(valid_matches, to_span)
    return F.filter(spans, lambda span: span["is_base"] | (span["score"] >= min_score))


def _score(match: Column, recognizer: Recognizer) -> Column:
    before = right(match["before"], lit(CHARS_BEFORE))
    context = concat_ws(" ", before, left(match["after"], lit(CHARS_AFTER)))
    boost = _contains_any_word(
        context, POSITIVE_CONTEXT_WORDS.get(recognizer.kind, [recognizer.kind])
    )
    score = recognizer.score + CONTEXT_WEIGHT * (
        boost - _contains_any_word(before, NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 2)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return text.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-base spans that are already covered by the preceding span."""

    def should_keep(span: Column, index: Column) -> Column:
        return span["is_base"] | (
            span["end"] > coalesce(get(spans, index - 1)["end"], lit(0))
        )

    return F.filter(spans, should_keep)
