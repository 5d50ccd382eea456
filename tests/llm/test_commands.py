"""Tests for the two CLI entry points and the stage outputs that a pipeline run persists."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from salescast.llm.__main__ import main
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    docs = with_clashing_columns(
        documents(spark, ["one two", "three", "one two", None])
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_cli_job_writes_output(spark, corpus_dir, tmp_path):
    main(
        ["exact_copies", "--data", corpus_dir, "--output", str(tmp_path / "result")],
        spark,
    )

    result = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(result, "doc_id", "keep_id") == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def fail_stage(spark, docs, sf_dir):
        raise RuntimeError("stopped for the test")

    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "sequences")
    args = ["--data", corpus_dir, "--store", store_dir, "--output", output_dir]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", corpus_pipeline.remove_copies), ("last", fail_stage)],
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.main(args, spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", fail_stage), ("last", corpus_pipeline.pack_sequences)],
    )
    corpus_pipeline.main(args, spark)

    (sequence,) = spark.read.parquet(output_dir).collect()
    assert (sequence.doc_ids, sequence.tokens) == ([2, 1], ["one", "two", "three"])

    documents(spark, ["another corpus"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run_and_persist(spark, str(tmp_path), store_dir)


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, corpus_dir, monkeypatch
):
    def record_input(spark, docs, sf_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        on_disk_counts.append(sum(path.exists() for path in input_files[1:]))
        return docs

    input_files, on_disk_counts = [], []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_input)] * 4)

    assert corpus_pipeline.run(spark, corpus_dir).count() == 4
    assert on_disk_counts == [0, 1, 1, 1] and [
        path.exists() for path in input_files
    ] == [True, False, False, False]
