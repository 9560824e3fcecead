import random

import numpy as np
import pytest

from pedalcast.llm.toxicity import (
    SATURATING_COUNT,
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
)
from pedalcast.runtime import create_report_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    verify_and_strip_extra_columns,
    generate_text,
    with_edge_case_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words used in place of real insults.
INSULTS = ["zorgblat", "QUÄXWIG", "fnurghy"]


def generate_labelled_docs(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            doc_id,
            f"{generate_text(rng, 20)} {rng.choice(INSULTS) * (doc_id % 4 == 0)}, {generate_text(rng, 20)}",
            int(doc_id % 4 == 0),
        )
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_docs(1, 400)
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (4, 0),
        (5, None),
        (None, 1),
        (-1, 0),
        (9999, 1),
    ]
    docs_df = documents(spark, with_edge_case_rows([row[:2] for row in rows]))
    return ToxicityModel.fit(
        docs_df,
        create_report_df(spark, labels, LABEL_SCHEMA),
        ToxicitySettings(max_rows_per_class=200),
    )


def test_classifies_unseen_texts_by_toxic_ngrams(spark, model):
    rows = generate_labelled_docs(2, 200)
    scores = dict(
        score_toxicity(documents(spark, [row[:2] for row in rows]), model).collect()
    )
    assert [int(scores[doc_id] >= 0.5) for doc_id, _, _ in rows] == [
        toxic for _, _, toxic in rows
    ]
    assert np.median(model.ratios) > 3


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(3), 200_000)
    non_toxic_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "kalo"),
        (7, "kalo"),
        (7, "kalo"),
        (8, long_text),
    ]
    docs_df = documents(
        spark, [*non_toxic_rows, (9, f"{long_text} Zorgblat!"), (None, "quäxwig")]
    )
    assert to_multiset(
        verify_and_strip_extra_columns(drop_toxic(docs_df, model), docs_df)
    ) == to_multiset(non_toxic_rows)


def test_score_increases_with_term_frequency_until_saturation(spark, model):
    rows = [
        (repeats, f"{INSULTS[0][:5]} " * repeats)
        for repeats in (1, 2, SATURATING_COUNT, 1_000)
    ]
    scored_rows = sorted(score_toxicity(documents(spark, rows), model).collect())
    score_once, score_twice, score_at_cap, score_above_cap = (
        row.score for row in scored_rows
    )
    assert score_once < score_twice < score_at_cap == score_above_cap


def test_loaded_model_preserves_scores(spark, model, tmp_path):
    docs_df = documents(spark, [row[:2] for row in generate_labelled_docs(2, 20)])
    model.save(spark, str(tmp_path))
    assert to_multiset(
        score_toxicity(docs_df, ToxicityModel.load(spark, str(tmp_path)))
    ) == to_multiset(score_toxicity(docs_df, model))


def test_empty_training_set_predicts_non_toxic(spark):
    model = ToxicityModel.fit(
        documents(spark, []), create_report_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        0
        < score_toxicity(documents(spark, [(1, INSULTS[0])]), model).first().score
        < 0.5
    )
