import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from pedalcast.llm.gru import END_SYMBOL, Network
from pedalcast.llm.language_model import LanguageModel, LanguageModelSettings
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    generate_text,
    with_edge_case_rows,
    words,
)

# Small enough that most word counts are looked up via the join and training spans multiple shards and rounds.
SETTINGS = LanguageModelSettings(
    words=12, word_classes=3, lookup_bits=9, shard_tokens=8_000
)
SAMPLE_SENTENCE = "First comes one, then two and three."


def build_random_network() -> Network:
    network = Network(np.array([0, 1, 3, 6]), embedding=3, hidden=4)
    return network.with_weights(
        np.random.default_rng(0).normal(0, 0.7, len(network.weights))
    )


def test_backpropagation_matches_finite_differences():
    network = build_random_network()
    targets = np.array(
        [[1, 4, END_SYMBOL, 2, 5, END_SYMBOL], [3, 3, 5, 1, 2, END_SYMBOL]], np.uint16
    )
    gradient, _ = network.gradient(
        np.roll(targets, 1).T.copy(), targets.T.copy(), np.zeros((4, 2))
    )

    def loss(weights: np.ndarray) -> float:
        return (
            -network.with_weights(weights)
            .log_likelihoods(targets.ravel(), np.array([3, 3, 6]))
            .sum()
            / targets.size
        )

    perturbations = 1e-6 * np.eye(len(gradient))
    numerical_gradient = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_continuation_probabilities_sum_to_one():
    network = build_random_network()
    sequences = [
        np.array(symbols, np.uint16)
        for symbols in itertools.product(range(6), repeat=2)
    ]
    initial_state = np.zeros((4, 1))
    hidden_states = [
        network._unroll(np.array([[END_SYMBOL], sequence[:1]]), initial_state)[0]
        for sequence in sequences
    ]
    probabilities = [
        network._predict(states, sequence)[0].prod()
        for states, sequence in zip(hidden_states, sequences)
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_batched_multi_window_scores_match_single_document_scores():
    network = build_random_network()
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 6, length), END_SYMBOL).astype(np.uint16)
        for length in [0, 900, *range(1, 200)]
    ]
    batched_scores = network.log_likelihoods(
        np.concatenate(sequences), np.array([len(sequence) for sequence in sequences])
    )
    individual_scores = [
        network.log_likelihoods(sequence, np.array([len(sequence)]))[0]
        for sequence in sequences[:9]
    ]
    assert batched_scores[:9] == pytest.approx(individual_scores)


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(2)
    return with_edge_case_rows(
        [
            (
                doc_id,
                f"{SAMPLE_SENTENCE} {SAMPLE_SENTENCE} {generate_text(rng, 10, 2_000)} {SAMPLE_SENTENCE}",
            )
            for doc_id in range(900)
        ]
    )


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return LanguageModel.fit(documents(spark, training_rows), SETTINGS)


def test_token_counts_and_unigram_scores_are_exact(spark, model, training_rows):
    def tokenize(text: str | None) -> list:
        return [*words(lowercase_ascii(text)), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    rows = with_edge_case_rows(
        [
            (1, SAMPLE_SENTENCE.upper()),
            (2, generate_text(random.Random(3), 30_000)),
            (3, "never seen"),
        ]
    )
    expected = [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10(counts[token] + 1) for token in tokens),
        )
        for tokens in (tokenize(text) for _, text in rows)
    ]
    log_normalizer = math.log10(counts.total() + len(counts) + 1)
    scored_rows = model.score(documents(spark, rows)).collect()
    actual = sorted(
        (row.n_tokens, row.n_known, row.unigram_score + row.n_tokens * log_normalizer)
        for row in scored_rows
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert np.array(actual) == pytest.approx(np.array(sorted(expected)))
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_learns_word_order(spark, model):
    rows = [
        (1, f"{SAMPLE_SENTENCE} {SAMPLE_SENTENCE}"),
        (2, " ".join(reversed(f"{SAMPLE_SENTENCE} {SAMPLE_SENTENCE}".split()))),
    ]
    original_row, reversed_row = sorted(model.score(documents(spark, rows)).collect())
    assert original_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert reversed_row.score + 5 < original_row.score > original_row.unigram_score


def test_training_is_independent_of_partitioning(spark, model, training_rows):
    retrained_model = LanguageModel.fit(
        documents(spark, training_rows[::-1]).repartition(5), SETTINGS
    )
    assert retrained_model.network.weights == pytest.approx(
        model.network.weights, abs=1e-4
    )


def test_loaded_model_preserves_scores_and_reads_from_save_directory(
    spark, model, tmp_path
):
    docs_df = documents(
        spark,
        [(1, SAMPLE_SENTENCE), (2, generate_text(random.Random(4), 500)), (3, None)],
    )
    model.save(spark, str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    actual, expected = (
        np.array(sorted(lm.score(docs_df).collect())) for lm in (loaded_model, model)
    )
    assert actual == pytest.approx(expected)
    assert all(tmp_path.name in path for path in loaded_model.word_counts.inputFiles())


def test_empty_corpus_yields_empty_vocabulary(spark):
    model = LanguageModel.fit(documents(spark, []), SETTINGS)
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "a b")])).first()[:4] == (1, 3, 0, 0.0)
