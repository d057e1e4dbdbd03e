"""Tests for the corpus operator CLI."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from martwright.llm import cli
from tests.llm.corpus import generate_text


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert len(cli.JOBS) == 10 and all(job.__name__ in help_text for job in cli.JOBS)


def test_job_writes_output_and_refuses_to_overwrite(
    spark, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    documents([generate_text(0, 80), generate_text(1, 80), "too short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = [
        "host_quality",
        "--corpus",
        str(tmp_path),
        "--output",
        str(tmp_path / "verdicts"),
    ]
    cli.main(args)
    assert pq.read_table(tmp_path / "verdicts").sort_by("doc_id")[
        "kept"
    ].to_pylist() == [True, True, False]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)
