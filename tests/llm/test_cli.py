import itertools
import random

import pytest

from pedalcast.llm.cli import main
from pedalcast.llm.queries import TOKENIZER_FILENAME
from pedalcast.llm.tokenizing import resolve_tokenizer_path
from pedalcast.runtime import create_report_df
from tests.llm import test_language_id
from tests.llm.corpus import to_multiset, generate_text
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_labelled_docs


@pytest.fixture
def new_path(tmp_path):
    counter = itertools.count()
    return lambda: str(tmp_path / f"table-{next(counter)}")


@pytest.fixture
def table(spark, new_path):
    def write_table(rows: list[tuple], schema: str) -> str:
        create_report_df(spark, rows, schema).write.parquet(path := new_path())
        return path

    return write_table


def test_chained_cleaning_commands_produce_packed_sequences(spark, table, new_path):
    rng = random.Random(1)
    shared_text = generate_text(rng, 80)
    unique_text = generate_text(rng, 60)
    secret_prefix = generate_text(rng, 20)
    # The password is a fake test value.
    texts = [
        shared_text,
        shared_text,
        f"{shared_text} end",
        f"{shared_text} {unique_text}",
        f"{secret_prefix} password=made-up-0123",
        "too short",
    ]
    docs_path = table(
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        "doc_id long, text string, source string",
    )
    cleaning_commands = [
        ["drop-copies"],
        ["drop-near-copies"],
        ["drop-passages"],
        ["drop-boilerplate"],
        ["mask-secrets"],
    ]
    for command in [
        *cleaning_commands,
        ["mix", "--weights", '{"web": 1}', "--share", "2"],
    ]:
        main([*command, "--docs", docs_path, "--result", docs_path := new_path()])
    expected = [(1, shared_text), (3, unique_text), (4, f"{secret_prefix} [SECRET]")]
    assert to_multiset(
        spark.read.parquet(docs_path).select("doc_id", "text")
    ) == to_multiset(expected * 2)

    packed_path = new_path()
    main(
        [
            "pack",
            "--docs",
            docs_path,
            "--tokenizer",
            resolve_tokenizer_path(TOKENIZER_FILENAME),
            "--end-id",
            "1",
            "--result",
            packed_path,
        ]
    )
    (sequence,) = spark.read.parquet(packed_path).collect()
    assert sorted(sequence.doc_ids) == [1, 1, 3, 3, 4, 4]


def test_saved_toxicity_model_filters_unseen_corpus(spark, table, new_path):
    train_rows = generate_labelled_docs(1, 200)
    test_rows = generate_labelled_docs(2, 40)
    model_path = new_path()
    result_path = new_path()
    train_path, test_path = (
        table([row[:2] for row in rows], "doc_id long, text string")
        for rows in (train_rows, test_rows)
    )
    main(
        [
            "fit-toxicity",
            "--docs",
            train_path,
            "--labels",
            table([row[::2] for row in train_rows], LABEL_SCHEMA),
            "--model-dir",
            model_path,
        ]
    )
    main(
        [
            "drop-toxic",
            "--docs",
            test_path,
            "--model-dir",
            model_path,
            "--result",
            result_path,
        ]
    )
    assert to_multiset(spark.read.parquet(result_path)) == to_multiset(
        [(doc_id, text) for doc_id, text, is_toxic in test_rows if not is_toxic]
    )
    with pytest.raises(FileNotFoundError, match="No language model is saved"):
        main(
            [
                "score-texts",
                "--docs",
                test_path,
                "--model-dir",
                model_path,
                "--result",
                new_path(),
            ]
        )


def test_saved_models_identify_languages_and_score_texts(spark, table, new_path):
    rows, results = test_language_id.sample(1, 60), {}
    docs_path = table(rows, test_language_id.SCHEMA)
    for fit_command, predict_command in [
        ("fit-languages", "identify-languages"),
        ("fit-language-model", "score-texts"),
    ]:
        main(
            [fit_command, "--docs", docs_path, "--model-dir", model_path := new_path()]
        )
        main(
            [
                predict_command,
                "--docs",
                docs_path,
                "--model-dir",
                model_path,
                "--result",
                result_path := new_path(),
            ]
        )
        results[predict_command] = spark.read.parquet(result_path)
    assert to_multiset(
        results["identify-languages"].select("doc_id", "lang_pred")
    ) == to_multiset([row[::2] for row in rows])
    assert results["score-texts"].filter(
        "score < 0 AND n_known = n_tokens"
    ).count() == len(rows)
