"""Tests for running corpus jobs from the command line."""

import pytest

from rollbook.llm import __main__ as command_line
from rollbook.llm.jobs import read_table
from rollbook.llm.rules import RULES


@pytest.fixture
def run(spark, sample_dir, tmp_path, monkeypatch):
    """Return a function that runs a job in the test Spark session and reads its output."""
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    def run_job(job):
        command_line.main([job, sample_dir, str(tmp_path / job)])
        return spark.read.parquet(str(tmp_path / job))

    return run_job


def test_jobs_write_expected_row_counts(spark, sample_dir, run):
    docs_df, turns_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "conversations")
    )
    assert (
        run("document_sketches").filter("distinct_shingles > 0").count()
        == docs_df.count()
    )
    assert run("chat_records").count() == turns_df.select("conv_id").distinct().count()
    assert run("rule_ablation").count() == len(RULES)
    assert (
        run("repaired_conversations").count()
        == turns_df.select("conv_id").distinct().count()
    )


def test_triples_are_written_for_every_fiftieth_embedding(spark, sample_dir, run):
    anchors_df = read_table(spark, sample_dir, "embeddings").filter("vec_id % 50 = 0")
    assert (
        run("training_triples").select("anchor_id").distinct().count()
        == anchors_df.count()
    )
