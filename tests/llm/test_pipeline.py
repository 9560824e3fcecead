import random

import corpus_pipeline
from pedalcast.runtime import materialize, create_report_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    verify_and_strip_extra_columns,
    generate_text,
    with_edge_case_rows,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_labelled_docs

SCHEMA = "doc_id long, text string, source string"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = generate_labelled_docs(13, 400)
    base_text = generate_text(random.Random(13), 20_000)
    duplicate_rows = [
        (500, base_text, "b"),
        (501, base_text.upper(), "b"),
        (502, f"{base_text} end", None),
    ]
    docs_df = documents(
        spark,
        [
            *with_edge_case_rows(
                [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text, _ in rows[1:]]
            ),
            *duplicate_rows,
        ],
        SCHEMA,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_report_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in rows], LABEL_SCHEMA
    ).write.parquet(str(tmp_path / "labels.parquet"))

    stage_outputs, current_df = {}, docs_df
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = current_df = materialize(
            stage(spark, current_df, str(tmp_path))
        )
    pieces_df = stage_outputs.pop("best_fit_packing")
    ids_by_stage = {
        name: [row[0] for row in verify_and_strip_extra_columns(output_df, docs_df)]
        for name, output_df in stage_outputs.items()
    }

    non_toxic_ids = {doc_id for doc_id, _, toxic in rows if not toxic}
    assert (
        set(ids_by_stage["toxicity"]) & set(range(400))
        == non_toxic_ids
        <= set(ids_by_stage["jaccard_join"])
    )
    retained_duplicate_ids = [
        set(ids_by_stage[name]) & {500, 501, 502}
        for name in ("toxicity", "exact_dedup", "jaccard_join")
    ]
    assert retained_duplicate_ids == [{500, 501, 502}, {501, 502}, {501}]
    assert max(map(ids_by_stage["source_mixing"].count, non_toxic_ids)) == 3
    assert to_multiset(pieces_df.filter("piece = 0").select("doc_id")) == to_multiset(
        [(doc_id,) for doc_id in ids_by_stage["source_mixing"]]
    )


def test_empty_corpus_yields_no_sequences(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    create_report_df(spark, [], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
