"""Tests for secret scanning. All credentials in this file are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm.automaton import LANE_BYTES, Automaton
from pedalcast.llm.secret_scan import (
    DEFAULT_RULES,
    SecretScanner,
    find_secrets,
    mask_secrets,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    verify_and_strip_extra_columns,
    with_edge_case_rows,
)

SCANNER = SecretScanner()
TEXT_FRAGMENTS = [
    "token",
    "PassWd",
    "secret",
    "api_key",
    "apikey",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
    "é",
    "K",
    "AKIA",
    "Q7ZZ",
]
TEXT_FRAGMENTS += ["abcd", "0123456789abcdef", "x", "eyJ", ".", "Bearer ", "://", "@"]
TEXT_FRAGMENTS += ["-----BEGIN ", "RSA ", "PRIVATE KEY-----"]


def find_secrets_with_regex(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(
            f"{rule.lead}(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_texts(texts: list[str]) -> list[list[tuple]]:
    spans_per_text = SCANNER.spans([text.encode() for text in texts]).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_spans_match_regex_reference(texts):
    assert scan_texts(texts) == [find_secrets_with_regex(text) for text in texts]


def test_matches_cross_lane_boundaries_but_not_text_boundaries():
    texts = [
        f"{' ' * shift}token = '{'ab12' * 200}' AKIA{'Z' * 12}"
        for shift in range(LANE_BYTES)
    ] + ["a" * 20] * 2
    assert scan_texts(texts) == [find_secrets_with_regex(text) for text in texts]


def test_match_below_min_length_still_suppresses_overlapping_match():
    assert scan_texts(["token=secret: abcdefghij", "secret: abcdefghij"]) == [
        [],
        [("assign", 0, 18)],
    ]


def test_equivalent_patterns_minimize_to_same_automaton():
    first = Automaton.compile(["(a|b)*abb"])
    second = Automaton.compile(["(a*b*)*ab{2}"])
    assert len(first.accepts) == 5
    assert first.steps == second.steps


@pytest.mark.parametrize("pattern", ["(a", "a)", r"\bword", "^a", "a+?", "(?:a)", "é"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError, match="Unsupported"):
        Automaton.compile([pattern])


def test_scans_every_row_without_truncation(spark):
    rows = with_edge_case_rows(
        [
            (1, "ü password=hunter2222"),
            (2, "é " * 600_000 + "f" * 32),
            (3, "ftp://me:letmein@host"),
        ]
    )
    actual = find_secrets(documents(spark, rows)).collect()
    assert to_multiset(
        [(doc_id, *map(tuple, spans)) for doc_id, spans in actual]
    ) == to_multiset(
        [(doc_id, *find_secrets_with_regex(text)) for doc_id, text in rows]
    )
    assert find_secrets(documents(spark, [])).collect() == []


def test_merges_overlapping_spans_into_one_mask(spark):
    docs_df = documents(
        spark, [(1, f"é token={'a' * 32} and AKIA{'B' * 12}."), (2, None)]
    )
    assert sorted(verify_and_strip_extra_columns(mask_secrets(docs_df), docs_df)) == [
        (1, "é [SECRET] and [SECRET]."),
        (2, None),
    ]
