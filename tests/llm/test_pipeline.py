import numpy as np
import pytest

import corpus_pipeline
from shelfline.llm.queries import MULTILINGUAL_RANKS_FILE
from shelfline.llm.vocabulary import TOKEN_ID_DTYPE
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    edge_case_documents,
    create_edge_case_df,
    edge_case_rows,
    generate_text,
    tiktoken_encoding,
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(100, 140)}
# The low-quality text is synthetic.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 120).upper().replace(" ", "!! ")
    for doc_id in range(200, 208)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[100].capitalize(),
    301: CLEAN_DOCS[101] + " and a little more",
    302: generate_text(302, 60) + " " + generate_text(900, 12),
    303: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_documents_df(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ).write.parquet(f"{path}/documents.parquet")
    create_documents_df(spark, [(1, generate_text(900, 30))], "item_id").write.parquet(
        f"{path}/benchmark.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2]
    ]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_applies_each_filter_and_encodes_remaining_documents(spark, folder):
    expected_docs = {
        doc_id: text for doc_id, text in CLEAN_DOCS.items() if doc_id != 100
    } | {300: INJECTED_DOCS[300]}
    results = collect_by_doc_id(corpus_pipeline.run(spark, folder))
    assert {
        doc_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for doc_id, row in results.items()
    } == {
        doc_id: tiktoken_encoding(MULTILINGUAL_RANKS_FILE).encode_ordinary(text)
        for doc_id, text in expected_docs.items()
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", {1, 2, 3}),
        ("exact_dedup", {1}),
        ("near_dedup", set()),
        ("decontamination", set()),
    ],
)
def test_filter_stages_preserve_schema_and_text_on_edge_case_input(
    spark, folder, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = create_edge_case_df(spark)
    filtered_df = stage(spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = {
        doc_id: text
        for doc_id, text in edge_case_documents().items()
        if doc_id not in dropped
    }
    assert {
        doc_id: row.text or "" for doc_id, row in collect_by_doc_id(filtered_df).items()
    } == expected
    assert stage(spark, docs_df.limit(0), folder).count() == 0


def test_encode_stage_handles_edge_case_rows_and_empty_input(spark, folder):
    assert len(
        corpus_pipeline.encode(spark, create_edge_case_df(spark), folder).collect()
    ) == len(edge_case_rows())
    assert (
        corpus_pipeline.encode(spark, create_documents_df(spark, []), folder).count()
        == 0
    )
