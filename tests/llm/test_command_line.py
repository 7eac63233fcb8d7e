"""Test running a corpus job from the command line."""

import pyarrow.parquet as pq

from shelfcast.llm.__main__ import main


def test_writes_output_to_folder_named_after_job(
    spark, small_chain, small_corpus, tmp_path, capsys
):
    main(["repetition_quality", "--input", small_chain, "--output", str(tmp_path)])
    assert "longest_repeat" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "repetition_quality").num_rows == len(small_corpus)
