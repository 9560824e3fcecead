"""Helpers for building small test corpora. All texts, insults and credentials in these tests are synthetic."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pedalcast.runtime import create_report_df

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "count",
    "score",
    "size",
    "hash",
    "root",
    "spans",
    "lane",
    "copies",
    "document",
    "version",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Éa éA b c \U0001f6b2\x00\x1f\x85",
    "x" * 5_000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names conflict with internal ones."""
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_report_df(spark, rows, schema).withColumns(extra_columns).repartition(3)
    )


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Append edge-case texts, a duplicate row, a duplicate ID with different text, and rows with null IDs."""
    (first_id, first_text, *rest), (_, second_text, *_) = rows[:2]
    edge_case_rows = [
        (-1 - i, text, *rest) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    return [
        *rows,
        *edge_case_rows,
        rows[2],
        (first_id, second_text, *rest),
        (None, first_text, *rest),
        (None, None, *rest),
    ]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "vo", "ri", "pe", "du"]
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = generate_text(rng, rng.randrange(3))
    return " ".join(tokens)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: DataFrame | list) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def verify_and_strip_extra_columns(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that the schema and extra columns are unchanged, then return the rows of ``result`` without those columns."""
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return [row[: -len(CONFLICTING_COLUMN_NAMES)] for row in rows]
