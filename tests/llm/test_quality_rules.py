"""Tests for quality rule evaluation, filtering policies and ablations."""

import random
from collections import Counter
from statistics import fmean

from reelgrove.llm import queries
from reelgrove.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    RULES,
    STRICT_POLICY,
    compute_ablations,
    apply_policy,
    evaluate_rules,
)
from reelgrove.sources.tables import create_local_df
from tests.helpers import get_physical_plan
from tests.llm.brute_force import base_measures, words
from tests.llm.corpora import docs_from_texts, generate_text


def test_query_computes_exact_metrics_and_keeps_clean_documents(
    spark, supplied_dir, supplied_texts, supplied_quality
):
    result = queries.quality_verdicts(spark, supplied_dir)
    assert "Python" not in get_physical_plan(result)
    rows = sorted(result.collect())
    assert [tuple(row)[1:6] for row in rows] == list(
        map(base_measures, supplied_texts.values())
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    for label in (0, 1):
        labeled_rows = [
            r
            for r in rows
            if not r.base_failed and supplied_quality.get(r.doc_id) == label
        ]
        assert fmean(row.kept == label for row in labeled_rows) >= 0.98


def test_metrics_match_brute_force_on_random_repetitive_text(spark):
    rng = random.Random(4)
    fragments = ["a ", "b ", "a\n", "\n", "b\t", "a\r\n", "<😀> "]
    texts = ["".join(rng.choices(fragments[: 2 + n % 6], k=n % 70)) for n in range(350)]
    actual = [
        tuple(row)[1:6]
        for row in sorted(evaluate_rules(docs_from_texts(spark, texts)).collect())
    ]
    assert actual == list(map(base_measures, texts))


def test_every_rule_can_fail(spark):
    clean = generate_text(1, 80)
    tokens, lines = words(clean), clean.split("\n")
    # Each text deliberately violates the rule named by its key.
    violations = {
        "few_words": generate_text(1, 19),
        "repeated_passages": " ".join(tokens + tokens[:20]),
        "symbols": clean.replace(" ", "# "),
        "word_length": "\n".join(
            line.replace(" ", "") for line in generate_text(1, 200).split("\n")
        ),
        "stutters": " ".join(f"{token} {token}" for token in tokens),
        "capitals": clean.upper(),
        "digits": " ".join(str(1000 + n) for n in range(40)),
        "duplicate_line_text": "\n".join(lines + lines[:1] * 6),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": clean.replace(".", "..."),
        "duplicate_lines": "\nYes.\n".join(lines),
        "few_sentences": clean.replace(".", ""),
    }
    assert list(violations) == list(RULES)
    rule_results = evaluate_rules(
        docs_from_texts(
            spark, [*violations.values(), clean, clean.replace("\n", "\r\n")]
        )
    )
    *failing_rows, lf_row, crlf_row = sorted(
        apply_policy(rule_results, STRICT_POLICY).collect()
    )
    for name, row in zip(violations, failing_rows):
        assert (
            row.failed_rules & RULE_BITS[name]
            and name in row.reasons.split(",")
            and not row.kept
        )
    for row in (lf_row, crlf_row):
        assert (row.failed_rules, row.reasons, row.kept, row.policy_version) == (
            0,
            "",
            True,
            3,
        )


def test_ablations_match_hand_computed_values(spark):
    few_words = RULE_BITS["few_words"]
    repeated = RULE_BITS["repeated_passages"]
    symbols = RULE_BITS["symbols"]
    rows = [
        (0, 50),
        (few_words, 3),
        (few_words | symbols, 4),
        (few_words | repeated, 18),
        (symbols, 70),
    ]
    rule_results = create_local_df(spark, rows, "failed_rules bigint, n_words bigint")
    assert sorted(
        map(tuple, compute_ablations(rule_results, [BASE_POLICY]).collect())
    ) == [
        (1, "few_words", 2, 3, 2, 7, repeated),
        (1, "repeated_passages", 2, 1, 0, 0, few_words),
    ]


def test_edge_case_tables(awkward):
    rule_results = evaluate_rules(awkward.docs)
    expected = [(doc_id, *base_measures(text)) for doc_id, text, _ in awkward.rows]
    assert Counter(tuple(row)[:6] for row in rule_results.collect()) == Counter(
        expected
    )
    assert compute_ablations(rule_results).isEmpty() == (not awkward.rows)
