import random
from collections import Counter

from pedalcast.llm.line_quality import (
    STATISTIC_COLUMNS,
    QualityRules,
    clean_documents,
    evaluate_quality,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    verify_and_strip_extra_columns,
    generate_text,
    with_edge_case_rows,
    words,
)

SCHEMA = "doc_id long, text string, source string"
FOOTER = "All rights reserved since 1999 by the makers of this made-up site"


def brute_force_line_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeated_words > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(11)
    fragments = ["a ", "a ", "B ", "\n", "\r\n", "é#", "<|>", "\t", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)
    ] + [generate_text(rng, 200_000, 20)]
    text_at_threshold = f"{generate_text(rng, 40)} a b c d e a b c d e"
    rows = with_edge_case_rows(
        [
            (doc_id, text, rng.choice(["x", None]))
            for doc_id, text in enumerate([*texts, text_at_threshold])
        ]
    )
    quality_df = evaluate_quality(documents(spark, rows, SCHEMA))
    expected = [(doc_id, *brute_force_line_metrics(text)) for doc_id, text, _ in rows]
    assert to_multiset(
        quality_df.select("doc_id", *STATISTIC_COLUMNS, "base_failed")
    ) == to_multiset(expected)
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_removes_per_host_boilerplate_and_drops_mostly_boilerplate_documents(spark):
    rng = random.Random(12)
    bodies = [generate_text(rng, 30) for _ in range(12)]
    footers = [FOOTER, FOOTER.upper(), f" {FOOTER}\r", FOOTER.replace("1999", "2024")]
    footer_rows = [
        (doc_id, f"{bodies[doc_id]}\n{footer}\n\n{bodies[doc_id][:9]}", None)
        for doc_id, footer in enumerate(footers)
    ]
    mostly_boilerplate_row = (4, f"{FOOTER}\nnothing else", None)
    other_host_rows = [
        (doc_id, f"{bodies[doc_id]}\n{FOOTER}", "quiet") for doc_id in range(5, 9)
    ]
    duplicate_rows = [(9, bodies[9], "quiet")] * 6
    docs_df = documents(
        spark,
        [
            *footer_rows,
            mostly_boilerplate_row,
            *other_host_rows,
            *duplicate_rows,
            (10, None, None),
        ],
        SCHEMA,
    )

    cleaned_rows = [
        (doc_id, f"{bodies[doc_id]}\n\n{bodies[doc_id][:9]}", None)
        for doc_id in range(4)
    ]
    assert to_multiset(
        verify_and_strip_extra_columns(clean_documents(docs_df), docs_df)
    ) == to_multiset([*cleaned_rows, *other_host_rows, *duplicate_rows])
    assert (
        evaluate_quality(docs_df, QualityRules(max_line_share=0.9))
        .filter("n_removed_words > 0")
        .isEmpty()
    )


def test_handles_empty_input(spark):
    assert clean_documents(documents(spark, [], SCHEMA)).collect() == []
