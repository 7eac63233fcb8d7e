"""Test that jobs with shuffles return the same result after a simulated executor loss removes their shuffle outputs."""

from collections import Counter
from contextlib import ExitStack

import pytest

import corpus_pipeline
from shelfcast.llm import jobs, tables

SHUFFLING_JOBS = [
    jobs.best_fit_packing,
    jobs.line_chunk_dedup,
    jobs.suffix_array_dedup,
    jobs.language_model_scores,
    jobs.benchmark_contamination,
    jobs.substring_dedup,
    jobs.simhash_groups,
    jobs.byte_bpe_round_trip,
    jobs.source_divergence,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS, ids=lambda job: job.__name__)
def test_recomputed_stages_return_same_rows(cluster_like, small_chain, job):
    result = job(cluster_like, small_chain)
    expected = Counter(result.collect())
    spark_env = cluster_like._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(result.collect()) == expected


def test_overlapping_writes_restore_shuffle_cleanup_config(spark):
    session = spark.newSession()
    config_key = tables._SHUFFLE_CLEANUP_KEY
    session.conf.set(config_key, False)
    with ExitStack() as first_write, ExitStack() as second_write:
        for write in (first_write, second_write):
            write.enter_context(tables._shuffle_cleanup_enabled(session))
        first_write.close()
        assert session.conf.get(config_key) == "true"
    assert session.conf.get(config_key) == "false"
