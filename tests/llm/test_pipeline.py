"""Tests for the corpus pipeline stages, in isolation and end to end, on synthetic documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm.tables import read_corpus
from tests.llm.corpora import (
    SCHEMA,
    row_multiset,
    create_df,
    edge_case_texts,
    random_text,
)

DOCUMENTS_SCHEMA = f"{SCHEMA}, lang string, source string, n_chars long"
LEAKED_TEXT = random_text("leak", 20)


def document(doc_id, text, lang="en"):
    return doc_id, text, lang, None, None


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    short_text = f"{random_text(1, 30)}\n{random_text(2, 30)}"
    long_text = random_text(3, 3000)
    texts = [
        short_text,
        "12 34",
        short_text,
        long_text,
        f"{long_text} more",
        f"{random_text(4, 40)} {LEAKED_TEXT}",
        random_text(5, 40),
    ]
    create_df(
        spark, [document(*row) for row in enumerate(texts)], DOCUMENTS_SCHEMA
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(0, LEAKED_TEXT)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_filters_expected_documents_per_stage_and_packs_the_rest(
    spark, folder, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs, sf_dir):
            stage_inputs.append(docs)
            return stage(session, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, folder)

    ids_by_stage = [
        sorted(row.doc_id for row in docs.collect()) for docs in stage_inputs
    ]
    assert ids_by_stage == [
        [0, 1, 2, 3, 4, 5, 6],
        [0, 2, 3, 4, 5, 6],
        [0, 3, 4, 5, 6],
        [0, 3, 5, 6],
        [0, 3, 6],
    ]
    assert all(
        docs.dtypes == read_corpus(spark, folder).dtypes for docs in stage_inputs
    )
    assert row_multiset(
        stage_inputs[-1], F.col("n_chars") - F.length("text")
    ) == Counter({(0,): 3})
    assert {row.doc_id for row in packed_df.collect()} == {0, 3, 6}


@pytest.mark.parametrize(
    "name, gone, copies",
    [
        ("language_id", {1000, 1001, 1002, 1004}, 2),
        ("line_dedup", set(), 2),
        ("simhash_near_dedup", {1001, 1002}, 1),
        ("benchmark_decontamination", set(), 2),
        ("best_fit_packing", set(), 2),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, name, gone, copies
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [document(*row) for row in edge_case_texts()] + [
        document(None, random_text(1, 50_000), None)
    ]
    result = stage(spark, create_df(spark, rows * 2, DOCUMENTS_SCHEMA), folder)
    result = result.filter("piece = 0") if name == "best_fit_packing" else result
    assert row_multiset(result, "doc_id") == Counter(
        {row[:1]: copies for row in rows if row[0] not in gone}
    )
    assert stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []
