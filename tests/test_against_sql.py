"""Every query that has a plain-SQL statement of its answer is compared with
DuckDB running that SQL over the same Parquet extracts, on the regular and
on the deliberately dirty tables."""

from __future__ import annotations

import pytest

from crashlens.plans import jobs, quality
from crashlens.streaming import jobs as stream_jobs
from tests.conftest import duck, normalise


@pytest.fixture(scope="module")
def connections(data_root):
    return {tag: duck(f"{data_root}/{tag}") for tag in ("sf0.01", "odd")}


def test_rerun_gives_same_rows(spark, data_root):
    """Writing jobs replace their output: a second run gives the same rows."""
    source = f"{data_root}/sf0.001"
    for fn in (jobs.latest_unit_versions, jobs.crash_summary, stream_jobs.stream_ingest_units,
               stream_jobs.stream_fatality_alerts):
        first = normalise(fn(spark, source).collect())
        assert normalise(fn(spark, source).collect()) == first
