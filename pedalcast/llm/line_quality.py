"""Quality filters for repetition within a text and for boilerplate lines shared by many documents of a host.

A single pass over the texts computes their statistics and a hash of each normalised line. Only the hashes are
shuffled: they are counted per host with map-side aggregation, then joined to the few lines above the thresholds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from pedalcast.llm.arrays import (
    first_occurrence_indices,
    hash_pair,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_list_array,
    to_struct_array,
)
from pedalcast.llm.cluster import (
    wrap_rows_in_struct,
    doc_id,
    store,
    make_text_udf,
    text_column,
)
from pedalcast.llm.words import WordIndex

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5
STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_LINES_FIELD = "lines array<struct<line: long, number: int, words: int>>"
_PROFILE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in STATISTIC_COLUMNS), _LINES_FIELD]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate on a host if it appears in more than ``max_line_documents`` of the host's documents and
    in more than ``max_line_share`` of them. Lines are compared after lowercasing ASCII letters, replacing digits
    with 0 and collapsing whitespace. A text fails the base rules if it has fewer than ``min_words`` words, or if
    more than ``max_repeat_percent`` of its words are in repeated 5-grams. It is also rejected if removing its
    boilerplate leaves fewer than ``min_words`` words, or less than ``min_left_percent`` of its words.
    """

    max_line_documents: int = 4
    max_line_share: float = 0.002
    min_words: int = 10
    max_repeat_percent: int = 20
    min_left_percent: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the statistics, boilerplate line numbers and filter result for each input row.

    The columns are doc_id, ``STATISTIC_COLUMNS``, base_failed, removed_lines (0-based), n_removed_words, kept, and
    a ``document`` hash of id, host and text. Rows with the same id, host and text count as one document and get
    the same result. Null hosts and ids are treated as ordinary values. A null or empty text has zero counts and is
    rejected. Long texts are not truncated, and an empty input returns no rows.
    """
    profile = make_text_udf(docs.sparkSession, _profile_texts, _PROFILE_SCHEMA)(
        text_column()
    ).alias("profile")
    keyed = docs.select(
        doc_id(), _document_key(host), xxhash64(host).alias("host"), profile
    )
    profiles = store(keyed.select("doc_id", "document", "host", "profile.*"))

    lines = profiles.select("document", "host", inline("lines"))
    host_doc_counts = profiles.groupBy("host").agg(
        count_distinct("document").alias("host_documents")
    )
    boilerplate = store(
        lines.groupBy("host", "line")
        .agg(count_distinct("document").alias("documents"))
        .filter(col("documents") > rules.max_line_documents)
        .join(store(host_doc_counts), "host")
        .filter(col("documents") > rules.max_line_share * col("host_documents"))
        .select("host", "line")
    )
    removals = (
        lines.join(boilerplate, ["host", "line"], "left_semi")
        .groupBy("document")
        .agg(sort_array(collect_set(struct("number", "words"))).alias("removed"))
    )

    n_words = col("n_words")
    n_remaining = col("n_words") - col("n_removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_remaining = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_left_percent * n_words
    )
    evaluated = profiles.join(store(removals), "document", "left").select(
        "doc_id",
        "document",
        *STATISTIC_COLUMNS,
        base_failed.alias("base_failed"),
        expr("coalesce(removed.number, array()) AS removed_lines"),
        expr(
            "coalesce(aggregate(removed.words, 0L, (total, words) -> total + words), 0) AS n_removed_words"
        ),
    )
    return evaluated.withColumn("kept", ~col("base_failed") & ~too_few_remaining)


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with boilerplate lines removed. Only ``text`` changes."""
    passed = store(
        evaluate_quality(docs, rules, host)
        .filter("kept")
        .select("document", "removed_lines")
        .distinct()
    )
    remove_lines_udf = make_text_udf(docs.sparkSession, _remove_lines, "binary")
    text = remove_lines_udf(text_column("row.text"), "removed_lines").cast("string")
    cleaned = (
        wrap_rows_in_struct(docs, _document_key(host))
        .join(passed, "document")
        .select("row", text.alias("cleaned"))
    )
    return cleaned.select(
        col("row").withField("text", col("cleaned")).alias("row")
    ).select("row.*")


def _document_key(host: str) -> Column:
    return xxhash64(doc_id(), xxhash64(host), text_column()).alias("document")


def _profile_texts(texts: list[bytes]) -> pa.Array:
    words = WordIndex(texts)
    is_char_start = ~words.blank & (words.data & 0xC0 != 0x80)
    hashes = []
    line_numbers = []
    word_counts = []
    line_counts = []
    dup_line_counts = []
    for text in texts:
        distinct_lines, start_index = set(), len(hashes)
        for line_number, line in enumerate(text.split(b"\n")):
            if normalised := line.lower().translate(_DIGITS_TO_ZERO).split():
                distinct_lines.add(line)
                hashes.append(xxhash.xxh3_64_intdigest(b" ".join(normalised)))
                line_numbers.append(line_number)
                word_counts.append(len(normalised))
        line_counts.append(len(hashes) - start_index)
        dup_line_counts.append(line_counts[-1] - len(distinct_lines))
    lines = to_struct_array(
        line=np.array(hashes, np.uint64).view(np.int64),
        number=np.array(line_numbers, np.int32),
        words=np.array(word_counts, np.int32),
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.add.reduceat(
            is_char_start, words.text_starts[:-1], dtype=np.int64
        ),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts], np.int64
        ),
        n_dup_lines=np.array(dup_line_counts, np.int64),
        n_repeat_words=_count_repeated_words(words),
        lines=to_list_array(lines, line_counts),
    )


def _count_repeated_words(words: WordIndex) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    text_ids = lengths_to_segment_ids(words.window_counts(REPEAT_WINDOW_WORDS)).astype(
        np.uint64
    )
    first_indices = first_occurrence_indices(
        hash_pair(text_ids, words.window_hashes(REPEAT_WINDOW_WORDS))
    )
    repeated_starts = words.window_starts(REPEAT_WINDOW_WORDS)[
        np.bincount(first_indices)[first_indices] > 1
    ]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[repeated_starts + offset] = True
    return np.diff(lengths_to_offsets(covered)[words.bounds])


def _remove_lines(texts: list[bytes], removed_lines: pa.Array) -> pa.Array:
    cleaned = [
        b"\n".join(
            line
            for line_number, line in enumerate(text.split(b"\n"))
            if line_number not in removed
        )
        for text, removed in zip(texts, map(set, removed_lines.to_pylist()))
    ]
    return pa.array(cleaned, pa.binary())
