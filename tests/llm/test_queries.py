"""Tests that run the queries against the sample tables with production settings."""

import hashlib
import math
import zlib

import pytest
from pyspark.sql import functions as F

from pedalcast.llm import queries, queries_sql
from pedalcast.llm.jaccard_join import JoinSettings
from pedalcast.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm import (
    test_jaccard_join,
    test_line_quality,
    test_mixing,
    test_packing,
    test_secret_scan,
)
from tests.llm.corpus import to_multiset


@pytest.fixture(scope="module")
def rows(spark, medium_dir):
    return (
        read_table(spark, medium_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["exact_duplicates", "near_duplicates", "repeated_passages"],
)
def test_query_matches_sql(spark, medium_dir, query, sql):
    assert_same_rows(query(spark, medium_dir), run_sql(sql, medium_dir))


def test_near_duplicates_match_brute_force(spark, medium_dir, rows):
    expected, _ = test_jaccard_join.brute_force_jaccard_join(
        rows, JoinSettings(width=3, percent=90)
    )
    assert to_multiset(queries.near_duplicates(spark, medium_dir)) == to_multiset(
        [row[:-1] for row in expected]
    )


def test_secret_findings_match_regex_reference(spark, medium_dir, rows):
    expected = []
    for doc_id, text, _ in rows:
        spans = test_secret_scan.find_secrets_with_regex(text)
        base_counts = {
            base_kind: sum(kind == base_kind for kind, _, _ in spans)
            for base_kind in ("assign", "access", "hex")
        }
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        base_findings = ",".join(
            entry
            for entry, span in zip(formatted_spans, spans)
            if span[0] in base_counts
        )
        expected.append(
            (
                doc_id,
                *base_counts.values(),
                hashlib.sha256(base_findings.encode()).hexdigest(),
                ",".join(formatted_spans),
            )
        )
    assert to_multiset(queries.secret_findings(spark, medium_dir)) == to_multiset(
        expected
    )


def test_quality_verdicts_keep_nearly_all_documents_passing_base_rules(
    spark, medium_dir, rows
):
    verdicts = queries.quality_verdicts(spark, medium_dir).collect()
    assert to_multiset([row[:7] for row in verdicts]) == to_multiset(
        [
            (doc_id, *test_line_quality.brute_force_line_metrics(text))
            for doc_id, text, _ in rows
        ]
    )
    assert sum(row.kept for row in verdicts) > 0.97 * sum(
        not row.base_failed for row in verdicts
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(spark, large_dir):
    scored_rows = (
        queries.toxicity_scores(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    confusion_matrix = to_multiset(
        [(row.toxic, row.predicted) for row in scored_rows if row.held_out]
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    scored_rows = queries.language_model_scores(spark, medium_dir).collect()
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert scored_rows[0].train_tokens == sum(
        row.n_tokens for row in scored_rows if not row.held_out
    )
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )


def test_source_mix_meets_targets(spark, medium_dir, rows):
    mixed_df = queries.source_mix(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    source_stats = (
        mixed_df.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert {source: target for source, target, _, _ in source_stats} == pytest.approx(
        test_mixing.targets(rows, 1.0)
    )
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for _, target, sampled_size, max_doc_size in source_stats
    )


def test_packed_sequence_count_is_near_optimal(spark, medium_dir, rows):
    pieces = queries.packed_sequences(spark, medium_dir).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == sorted(
        row.doc_id for row in rows
    )
    n_sequences = test_packing.validate_and_count_sequences(
        [(p.sequence_id, p.offset, p.length) for p in pieces], queries.SEQUENCE_TOKENS
    )
    assert (
        n_sequences
        <= math.ceil(sum(piece.length for piece in pieces) / queries.SEQUENCE_TOKENS)
        + 1
    )
