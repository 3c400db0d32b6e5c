"""The command-line runner."""

from __future__ import annotations

from crashlens.__main__ import main


def test_lists_jobs_with_descriptions(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in lines}
    assert {"top_makes_speeding_licensed", "stream_ingest_units", "analysis_report"} <= names
    assert all(len(line.split()) > 1 for line in lines), "every job has a description"


def test_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "makes")
    assert main(["make_frequency", f"{data_root}/sf0.001", "--output", out, "--format", "parquet"]) == 0
    written = spark.read.parquet(out)
    units = spark.read.parquet(f"{data_root}/sf0.001/units.parquet")
    assert written.agg({"count": "sum"}).first()[0] == units.count()
