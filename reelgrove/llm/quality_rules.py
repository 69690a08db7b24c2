"""Rule-based quality filtering with a bitmask of failed rules, using only built-in functions.

Texts are scanned once to build a narrow results table of measures and one bit per failed rule. A
policy is a mask over those bits, so applying another policy or running a rule ablation needs only
the stored results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat_ws,
    count,
    inline,
    lit,
    when,
)

from reelgrove.llm.columns import expand_struct, named_struct, safe_ratio
from reelgrove.llm.measures import compute_measures

RULE_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_capitals",
    "n_digits",
    "n_lines",
    "line_chars",
    "dup_line_chars",
    "n_bullet_lines",
    "n_sentence_lines",
    "n_ellipsis_lines",
)


def _exceeds_percent(
    count_col: str, percent: int, total_col: str
) -> Callable[[], Column]:
    return lambda: 100 * col(count_col) > percent * col(total_col)


# The failure condition of each rule. A rule's position here determines its bit, so only append new
# rules at the end to keep stored results valid.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: col("n_words") < 20,
    "repeated_passages": _exceeds_percent("n_repeat_words", 30, "n_words"),
    "symbols": _exceeds_percent("n_symbols", 10, "n_words"),
    "word_length": lambda: ~safe_ratio(col("word_chars"), col("n_words")).between(
        2, 15
    ),
    "stutters": _exceeds_percent("n_stutters", 30, "n_words"),
    "capitals": _exceeds_percent("n_capitals", 40, "word_chars"),
    "digits": _exceeds_percent("n_digits", 50, "word_chars"),
    "duplicate_line_text": _exceeds_percent("dup_line_chars", 30, "line_chars"),
    "bullet_lines": _exceeds_percent("n_bullet_lines", 90, "n_lines"),
    "ellipsis_lines": _exceeds_percent("n_ellipsis_lines", 30, "n_lines"),
    "duplicate_lines": _exceeds_percent("n_dup_lines", 30, "n_lines"),
    "few_sentences": lambda: 2 * col("n_sentence_lines") < col("n_lines"),
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return the ``failed_rules`` bitmask restricted to this policy's rules."""
        return col("failed_rules").bitwiseAND(
            sum(RULE_BITS[name] for name in set(self.rules))
        )

    def keeps(self) -> Column:
        """Check that a row passes every rule in this policy."""
        return self.failures() == 0


BASE_POLICY = Policy(1, ("few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "word_length",
        "stutters",
        "capitals",
        "digits",
        "duplicate_line_text",
        "bullet_lines",
        "ellipsis_lines",
    ),
)
STRICT_POLICY = Policy(3, (*STANDARD_POLICY.rules, "duplicate_lines", "few_sentences"))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``RULE_MEASURES`` and the ``failed_rules`` bitmask for every row.

    Null or empty text has all-zero measures and fails ``few_words``. Texts are measured in full
    regardless of length, and a ratio equal to its threshold passes. Duplicate rows and null ids get
    no special handling, and empty input returns no rows.
    """
    bits = (
        when(predicate(), RULE_BITS[name]).otherwise(0)
        for name, predicate in RULES.items()
    )
    measures = docs.select(
        "doc_id", expand_struct(compute_measures(col("text"), RULE_MEASURES))
    )
    return measures.withColumn("failed_rules", sum(bits).cast("bigint"))


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add or replace ``kept``, the comma-separated rejection ``reasons`` and ``policy_version``."""
    reasons = (
        when(policy.failures().bitwiseAND(bit) != 0, name)
        for name, bit in RULE_BITS.items()
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(),
            "reasons": concat_ws(",", *reasons),
            "policy_version": lit(policy.version),
        }
    )


def compute_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report the effect of removing each rule from each policy. Empty input returns no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``words_regained``
    count the documents and words that would be kept without it. ``fails_with`` is a bitmask of the
    policy's other rules that any of the failing documents also fail.
    """
    counts_by_mask = rule_results.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        named_struct(
            policy_version=lit(policy.version),
            rule=lit(name),
            bit=lit(RULE_BITS[name]).cast("bigint"),
            failures=policy.failures(),
        )
        for policy in policies
        for name in policy.rules
    ]
    failures, bit = col("failures"), col("bit")
    has_failed = failures.bitwiseAND(bit) != 0

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        counts_by_mask.select("documents", "words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("documents", failures == 0).alias("n_kept"),
            sum_if("documents", has_failed).alias("n_failed"),
            sum_if("documents", failures == bit).alias("n_regained"),
            sum_if("words", failures == bit).alias("words_regained"),
            bit_or(when(has_failed, failures.bitwiseXOR(bit)).otherwise(0)).alias(
                "fails_with"
            ),
        )
    )
