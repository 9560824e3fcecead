"""Detect and mask credentials using one combined automaton for all rules.

A single pass over the bytes finds the positions where a match of any rule ends. Small per-rule automata then run
only around those positions to find the start of each match and the length of its secret. The scan needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pedalcast.llm.arrays import lengths_to_offsets
from pedalcast.llm.automaton import SEPARATOR, START_STATE, Automaton
from pedalcast.llm.cluster import doc_id, make_text_udf, text_column

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches the prefix pattern ``lead`` followed by the pattern ``secret``.

    A rule's matches are leftmost-longest and non-overlapping. Matches whose secret is shorter than ``min_length``
    bytes are then dropped.
    """

    kind: str
    lead: str
    secret: str
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]+",
        8,
    ),
    SecretRule("access", "", "AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "", "[0-9a-f]{32,}"),
)
# PEM key headers, JSON web tokens, HTTP bearer tokens, and passwords inside URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", "", "-----BEGIN ([A-Z]+ )?PRIVATE KEY-----"),
    SecretRule(
        "web_token", "", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40
    ),
    SecretRule("bearer", "Bearer +", "[A-Za-z0-9._~+/=-]+", 24),
    SecretRule("url_password", "://[A-Za-z0-9._%-]+:", "[A-Za-z0-9._~%!$&*+=-]+@", 5),
)


class SecretScanner:
    """Secret rules compiled to automata. Their size depends only on the rules, not on the input."""

    def __init__(self, rules: Sequence[SecretRule] = DEFAULT_RULES):
        patterns = [_build_full_pattern(rule) for rule in rules]
        self.rules = tuple(rules)
        self.combined = Automaton.compile(patterns, anywhere=True)
        self._backwards = [
            Automaton.compile([pattern], anywhere=True, backwards=True)
            for pattern in patterns
        ]
        self._whole = [Automaton.compile([pattern]) for pattern in patterns]
        self._leads = [Automaton.compile([rule.lead]) for rule in rules]

    def byte_spans(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """Return each text's matches as sorted (start, rule index, end) tuples, with byte offsets."""
        data = bytes([SEPARATOR]).join(texts)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        states = self.combined.states(data)
        match_ends = np.flatnonzero((self.combined.accepts != 0).take(states))
        rule_masks = self.combined.accepts[states[match_ends]]
        spans = [[] for _ in texts]
        for rule_index in range(len(self.rules)):
            for start, end in self._matches(
                rule_index, data, match_ends[rule_masks >> rule_index & 1 == 1].tolist()
            ):
                text_index = np.searchsorted(text_starts, start, side="right") - 1
                offset = int(text_starts[text_index])
                spans[text_index].append((start - offset, rule_index, end - offset))
        return [sorted(matches) for matches in spans]

    def spans(self, texts: list[bytes]) -> pa.Array:
        """Return each text's matches, with code point offsets."""
        results = []
        for text, matches in zip(texts, self.byte_spans(texts)):
            results.append([])
            byte_offset = char_offset = 0
            for start, rule_index, end in matches:
                char_offset += _count_code_points(text[byte_offset:start])
                results[-1].append(
                    (
                        self.rules[rule_index].kind,
                        char_offset,
                        char_offset + _count_code_points(text[start:end]),
                    )
                )
                byte_offset = start
        return pa.array(results, _SPANS_TYPE)

    def masked(self, texts: list[bytes], mask: bytes) -> pa.Array:
        results = []
        for text, matches in zip(texts, self.byte_spans(texts)):
            parts, cursor = [], 0
            for start, _, end in matches:
                if start >= cursor:
                    parts += [text[cursor:start], mask]
                cursor = max(cursor, end)
            results.append(b"".join([*parts, text[cursor:]]))
        return pa.array(results, pa.binary())

    def _matches(
        self, rule_index: int, data: bytes, match_ends: list[int]
    ) -> Iterator[tuple[int, int]]:
        last_end = 0
        for start in reversed(self._possible_starts(rule_index, data, match_ends)):
            if start >= last_end:
                last_end = self._whole[rule_index].longest_match(data, start)
                if (
                    last_end - self._leads[rule_index].longest_match(data, start)
                    >= self.rules[rule_index].min_length
                ):
                    yield start, last_end

    def _possible_starts(
        self, rule_index: int, data: bytes, match_ends: list[int]
    ) -> list[int]:
        """Scan backwards from each match's last byte until no partial match remains. No byte is read twice."""
        reverse_automaton = self._backwards[rule_index]
        starts = []
        position = len(data)
        for match_end in reversed(match_ends):
            if match_end >= position:
                continue
            state = START_STATE
            for position in range(match_end, -1, -1):
                state = reverse_automaton.steps[state][data[position]]
                if reverse_automaton.accepts[state]:
                    starts.append(position)
                if state == START_STATE:
                    break
        return starts


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return doc_id and ``spans`` of (kind, start, end) for each input row, in code points with an exclusive end.

    Spans are ordered by start and then by rule; spans from different rules may overlap. Long texts are not
    truncated, and a null or empty text has no spans. Null ids and duplicate rows pass through unchanged.
    """
    scan_udf = make_text_udf(
        docs.sparkSession,
        SecretScanner(rules).spans,
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select(doc_id(), scan_udf(text_column()).alias("spans"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret span, or group of overlapping spans, in ``text`` with ``mask``. Null texts stay null."""
    scanner = SecretScanner(rules)
    mask_udf = make_text_udf(
        docs.sparkSession, lambda texts: scanner.masked(texts, mask.encode()), "binary"
    )
    return docs.withColumn(
        "text", when(col("text").isNotNull(), mask_udf(text_column()).cast("string"))
    )


def _build_full_pattern(rule: SecretRule) -> str:
    """Concatenate the lead and secret patterns. A case-insensitive lead makes the whole pattern case-insensitive."""
    flags = "(?i)" if rule.lead.startswith("(?i)") else ""
    return f"{flags}({rule.lead.removeprefix(flags)})({rule.secret})"


def _count_code_points(utf8: bytes) -> int:
    return len(utf8.decode(errors="replace"))
