"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
from collections import Counter

from reelgrove.llm import queries
from reelgrove.llm.personal_data import find_pii, mask_pii
from tests.helpers import get_physical_plan
from tests.llm.brute_force import PII_PATTERNS, find_base_spans, summarize_spans
from tests.llm.corpora import docs_from_texts


def find_spans(spark, texts) -> list[list]:
    return [
        row.spans for row in sorted(find_pii(docs_from_texts(spark, texts)).collect())
    ]


def get_base_spans(spans) -> list[tuple]:
    return [(span.kind, span.start, span.end) for span in spans if span.is_base]


def test_query_matches_brute_force(spark, supplied_dir, supplied_texts):
    result = queries.personal_data_spans(spark, supplied_dir)
    assert "Python" not in get_physical_plan(result)
    actual = {row.doc_id: tuple(row)[1:-1] for row in result.collect()}
    assert actual == {
        doc_id: summarize_spans(text, PII_PATTERNS)
        for doc_id, text in supplied_texts.items()
    }


def test_base_spans_match_reference_patterns_on_random_text(spark):
    fragments = "a@b.c x.y@ex-1.org 4111111111111111 0000000 1.2.3 0255 256 +1 555 (20) 😀 é".split()
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments, *"  ..-+@_\n"], k=40)) for _ in range(400)
    ]
    actual = [get_base_spans(spans) for spans in find_spans(spark, texts)]
    assert actual == [find_base_spans(text, PII_PATTERNS) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(PII_PATTERNS)


def test_additional_spans_depend_on_checksums_and_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": [("iban", 0.9)],
        "bank DE89370400440532013000": [("iban", 1.0)],
        "bank DE89370400440532013001": [],
        "card 4111 1111 1111 1111": [("card", 1.0)],
        "card 4111 1111 1111 1112": [],
        "4111111111111111 5500005555555559": [("card", 0.7), ("card", 0.7)],
        "call (202) 555-0143": [("phone", 0.7)],
        "part (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "+1 (202) 555-0143 192.0.2.17": [("phone", 0.7), ("ip", 0.6)],
        "my SSN is 219-09-9999": [("ssn", 0.7)],
        "my SSN is 000-09-9999": [],
        "ssn of order 219-09-9999": [],
        "version 1.2.3.4": [("ip", 0.3)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in find_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_masking_numbers_preserves_trailing_text(spark):
    cases = {
        "BE68 5390 0754 7034 BIC": "[IBAN] BIC",
        "AT61 1904 3002 3457 3201 2500 EUR": "[IBAN] 2500 EUR",
        "ES91 2100 0418 4502 0005 1332 BE68 5390 0754 7034": "[IBAN] [IBAN]",
        "BE68 5390 0754 7035 BIC": "BE68 5390 0754 7035 BIC",
        "3782 822463 10005 12/29": "[CARD] 12/29",
    }
    masked = sorted(mask_pii(docs_from_texts(spark, cases)).collect())
    assert [row.text for row in masked] == list(cases.values())


def test_distinguishes_ipv6_addresses_from_other_colon_separated_text(spark):
    addresses = [
        "2001:db8:0:1:2:3:4:ABCD",
        "2001:db8::8a2e:370:7334",
        "fe80::1ff:fe23:4567:890a",
    ]
    non_addresses = [
        "2001:db8:0:1:2:3:4",
        "2001::db8::1",
        "2001:db8:0:1:2:3:4:5:6",
        "2024:12:30:45",
    ]
    non_addresses += ["x[2000::2]", "face::add::bed", "2a:00:11:22:33:44:55:66"]
    docs = docs_from_texts(
        spark, [f"from {text}: ok" for text in addresses + non_addresses]
    )
    masked = [row.text for row in sorted(mask_pii(docs).collect())]
    assert masked == [
        f"from {text}: ok" for text in ["[IP]"] * len(addresses) + non_addresses
    ]


def test_long_runs_and_many_spans_take_linear_time(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000,
        "é a@b.co " * 30_000,
    ]
    assert [len(spans) for spans in find_spans(spark, texts)] == [0, 0, 1, 30_000]
    assert (
        mask_pii(docs_from_texts(spark, texts[-1:])).first().text
        == "é [EMAIL] " * 30_000
    )


def test_overlapping_spans_get_one_placeholder(spark):
    docs = docs_from_texts(spark, ["😀 x@192.0.2.17,\ufeff+1 202 555 0143"])
    assert mask_pii(docs).first().text == "😀 [EMAIL],\ufeff[PHONE]"


def test_edge_case_tables(awkward):
    actual = find_pii(awkward.docs).collect()
    expected = [
        (doc_id, *find_base_spans(text, PII_PATTERNS))
        for doc_id, text, _ in awkward.rows
    ]
    assert Counter(
        (row.doc_id, *get_base_spans(row.spans)) for row in actual
    ) == Counter(expected)

    def mask_row(doc_id, text, *other_fields):
        return (
            doc_id,
            text and text.replace("ann@example.org", "[EMAIL]"),
            *other_fields,
        )

    result = mask_pii(awkward.docs).collect()
    assert Counter(map(tuple, result)) == Counter(
        mask_row(*row) for row in awkward.docs.collect()
    )
