import random

import numpy as np
import pytest

from pedalcast.llm.arrays import softmax
from pedalcast.llm.language_id import (
    WINDOW_BYTES,
    ByteConvNet,
    LanguageIdentifier,
    LanguageSettings,
    identify_languages,
)
from tests.llm.corpus import to_multiset, documents, with_edge_case_rows

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "greek": ["αβ", "γδ", "εζ"],
}


def generate_sentence(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def sample(seed: int, num_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=num_docs)
    return [
        (doc_id, generate_sentence(rng, language, rng.randrange(2, 60)), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    docs = documents(
        spark, [*with_edge_case_rows(sample(1, 400)), (999, "cba fed", None)], SCHEMA
    )
    return LanguageIdentifier.fit(docs, LanguageSettings(max_windows=500, steps=150))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(ByteConvNet(3).weights))
    windows = rng.integers(0, 200, (5, WINDOW_BYTES)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def loss(perturbed_weights: np.ndarray) -> float:
        return -np.log(
            softmax(ByteConvNet(3, perturbed_weights).logits(windows), axis=1)[
                np.arange(5), labels
            ]
        ).mean()

    gradient = ByteConvNet(3, weights).gradient(windows, labels)
    for delta in rng.normal(0, 1e-7, (5, len(weights))):
        assert gradient @ delta == pytest.approx(
            (loss(weights + delta) - loss(weights - delta)) / 2, rel=1e-4
        )


def test_identifies_language_of_unseen_texts(spark, identifier):
    rows = sample(2, 200)
    predictions = identify_languages(
        documents(spark, [row[:2] for row in rows]), identifier
    ).collect()
    assert identifier.languages == sorted(SYLLABLES)
    assert to_multiset([row[:2] for row in predictions]) == to_multiset(
        [(doc_id, language) for doc_id, _, language in rows]
    )
    assert all(1 / 3 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, identifier
):
    rng = random.Random(3)
    mostly_down_text = f"{generate_sentence(rng, 'up', 10_000)} {generate_sentence(rng, 'down', 200_000)}"
    expected_by_text = {
        None: "und",
        "": "und",
        "12 + 34\n": "und",
        "\U0001f6b2": "und",
        "ABCDEF": "up",
        mostly_down_text: "down",
    }
    rows = [(doc_id, text) for text in expected_by_text for doc_id in (None, 1, 1)]
    predictions = identify_languages(documents(spark, rows), identifier).select(
        "doc_id", "lang_pred"
    )
    assert to_multiset(predictions) == to_multiset(
        [(doc_id, expected_by_text[text]) for doc_id, text in rows]
    )


def test_load_restores_latest_saved_identifier(spark, identifier, tmp_path):
    docs = documents(spark, [row[:2] for row in sample(2, 20)])
    folder = str(tmp_path)
    for saved in (LanguageIdentifier([], ByteConvNet(0)), identifier):
        saved.save(spark, folder)
        restored = LanguageIdentifier.load(spark, folder)
        assert to_multiset(identify_languages(docs, restored)) == to_multiset(
            identify_languages(docs, saved)
        )


def test_handles_empty_training_and_prediction_input(spark, identifier):
    untrained_identifier = LanguageIdentifier.fit(documents(spark, [], SCHEMA))
    assert identify_languages(
        documents(spark, [(1, "abc")]), untrained_identifier
    ).collect() == [(1, "und", 0.0)]
    assert identify_languages(documents(spark, []), identifier).collect() == []
