import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm.substring_dedup import (
    PassageSettings,
    remove_repeated_passages,
    find_repeated_spans,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    verify_and_strip_extra_columns,
    generate_text,
    with_edge_case_rows,
    words,
)

WORD_LISTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=40)


def windows(tokens: list[str], width: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


@settings(max_examples=500, deadline=None)
@given(WORD_LISTS, st.lists(WORD_LISTS, min_size=1, max_size=3), st.integers(1, 6))
def test_repeated_spans_cover_exactly_the_windows_found_in_references(
    block, references, width
):
    reference_windows = {
        window for reference in references for window in windows(reference, width)
    }
    expected = {
        start + offset
        for start, window in enumerate(windows(block, width))
        if window in reference_windows
        for offset in range(width)
    }
    spans = find_repeated_spans(
        " ".join(block).encode(),
        [" ".join(reference).encode() for reference in references],
        width,
    )
    assert {
        position for start, end in spans for position in range(start, end)
    } == expected


def test_detects_window_spanning_two_short_factors():
    assert list(find_repeated_spans(b"a b c d e", [b"a b c", b"b c d e"], 4)) == [
        (1, 5)
    ]


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    first_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in windows(words(text), width):
            first_doc_id_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        candidate_windows = [] if doc_id is None else windows(tokens, width)
        duplicate_starts = [
            start
            for start, window in enumerate(candidate_windows)
            if first_doc_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                *(word for i, word in enumerate(tokens) if i not in removed_positions),
            )
        )
    return results


def shared_passages(draw: random.Random) -> list[str]:
    common_passage = generate_text(draw, 70)
    long_text = generate_text(draw, 20_000)
    texts = [
        f"{generate_text(draw, draw.randrange(300))}\n{common_passage}  {generate_text(draw, draw.randrange(60))}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        apply_random_edits(draw, long_text, 300),
        common_passage.upper(),
        "la " * 700,
        "la " * 49,
        "la " * 50,
    ]
    return texts + [
        " ".join(long_text.split()[start : start + size])
        for start in (0, 230, 511)
        for size in (49, 50, 51)
    ]


def two_words(draw: random.Random) -> list[str]:
    return [generate_text(draw, draw.randrange(80), 2) for _ in range(60)]


@pytest.mark.parametrize(
    ("texts", "options"),
    [(shared_passages, PassageSettings()), (two_words, PassageSettings(12, 7))],
)
def test_substring_dedup_matches_brute_force(spark, texts, options):
    rng = random.Random(7)
    generated_texts = texts(rng)
    rows = with_edge_case_rows(
        list(zip(rng.sample(range(1000), len(generated_texts)), generated_texts))
    )
    deduplicated_rows = remove_repeated_passages(
        documents(spark, rows), options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, *words(row.text))
        for row in deduplicated_rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_substring_dedup(rows, options.window)
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_detects_window_whose_anchor_first_occurs_in_previous_block(spark, partitions):
    source_words = generate_text(random.Random(8), 6_000).split()
    stride = PassageSettings().block_windows
    rows = [
        (0, " ".join(source_words)),
        *((i, " ".join(source_words[i * stride :][:50])) for i in range(1, 20, 3)),
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows).repartition(partitions)
    ).select("doc_id", "n_removed")
    assert sorted(result_df.collect()) == [
        (doc_id, 50 if doc_id else 0) for doc_id, _ in rows
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "x y z"), (2, " é\tb\nx  y\nz c\n"), (3, None)])
    result_df = remove_repeated_passages(docs_df, PassageSettings(window=3)).drop(
        "n_words", "n_removed", "removed_spans"
    )
    assert sorted(verify_and_strip_extra_columns(result_df, docs_df)) == [
        (1, "x y z"),
        (2, " é\tb\nc\n"),
        (3, None),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
