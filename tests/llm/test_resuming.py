"""Tests for checkpointing each pipeline stage and resuming an interrupted run, on synthetic documents."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm.tables import stored
from shelfcast.sources import files
from shelfcast.sources.scratch import temporary_tables


def append_input_batch(spark, folder, table, first_id):
    batch_df = spark.range(first_id, first_id + 4, numPartitions=1).selectExpr(
        "id AS doc_id", "'some text' AS text"
    )
    batch_df.write.parquet(f"{folder}/{table}.parquet", "append")


def collect_doc_ids(docs):
    return sorted(row.doc_id for row in docs.collect())


@pytest.fixture
def folder(spark, tmp_path):
    for table in ("documents", "benchmark"):
        append_input_batch(spark, tmp_path / "corpus", table, 0)
    return str(tmp_path / "corpus")


def test_run_resumes_from_last_checkpoint_unless_inputs_change(
    spark, folder, tmp_path, monkeypatch
):
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(session, docs, sf_dir):
            stage_calls.append(doc_id)
            filtered_df = docs.filter(F.col("doc_id") != doc_id)
            failing_df = filtered_df.withColumn(
                "text", F.raise_error("stopped by the test").cast("string")
            )
            return failing_df if stage_calls == [0, 1] else filtered_df

        return f"without_{doc_id}", stage

    def run_pipeline():
        return collect_doc_ids(
            corpus_pipeline.run(spark, folder, str(tmp_path / "work"))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [2, 3] and stage_calls == [0, 1, 1]
    append_input_batch(spark, folder, "documents", 4)
    assert run_pipeline() == [2, 3, 4, 5, 6, 7] and stage_calls[3:] == [0, 1]
    append_input_batch(spark, folder, "benchmark", 4)
    assert run_pipeline() == [2, 3, 4, 5, 6, 7] and stage_calls[5:] == [0, 1]


def test_stage_persists_empty_result_and_deletes_intermediate_files(
    spark, folder, monkeypatch
):
    intermediate_files = []

    def drop_all_rows(session, docs, sf_dir):
        materialized_df = stored(docs)
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.filter("doc_id < 0")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_all_rows), ("second", drop_all_rows)]
    )
    with temporary_tables(spark):
        result = corpus_pipeline.run(spark, folder)
        assert result.columns == ["doc_id", "text"] and collect_doc_ids(result) == []
        assert intermediate_files and not any(
            files.exists(spark, path) for path in intermediate_files
        )
    assert not files.exists(spark, result.inputFiles()[0])
