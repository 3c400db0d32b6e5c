"""Properties of the report analyses: independence from row order and
partitioning, the effect of doubling every vehicle row, and the shape of
their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans import report
from crashlens.sources.extracts import load_crash_tables
from tests.conftest import normalise

UNCHANGED_BY_DOUBLING = {1, 2, 4, 5, 9}
DOUBLED = {3, 6, 7, 8, 10}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_crash_tables(spark, f"{data_root}/sf0.01", register=False)


def _rows(fn, t):
    return [tuple(r) for r in fn(t).collect()]


@pytest.mark.parametrize("number", sorted(report.ANALYSES))
def test_independent_of_order_and_partitioning(tables, number):
    _, fn = report.ANALYSES[number]
    shuffled = {k: v.repartition(7).orderBy(F.rand(1)) for k, v in tables.items()}
    assert normalise(_rows(fn, shuffled)) == normalise(_rows(fn, tables))


@pytest.mark.parametrize("number", sorted(report.ANALYSES))
def test_doubling_every_vehicle(tables, number):
    _, fn = report.ANALYSES[number]
    doubled = dict(tables, units=tables["units"].unionByName(tables["units"]))
    base, twice = _rows(fn, tables), _rows(fn, doubled)
    if number in UNCHANGED_BY_DOUBLING:
        assert twice == base
    else:
        assert normalise([r[:-1] + (r[-1] * 2,) for r in base]) == normalise(twice)


def test_scans_read_only_needed_columns_with_pushed_filters(tables):
    plan = report.motorcycle_crashes(tables["units"])._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<CRASH_ID:bigint,VEH_BODY_STYL_ID:string>" in scan
    assert "StringContains(VEH_BODY_STYL_ID,MOTORCYCLE)" in scan
    plan = report.top_zips_alcohol_positive(tables["units"], tables["primary_person"])._jdf.queryExecution() \
        .executedPlan().toString()
    person_scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "DRVR_ZIP" in line)
    assert "EqualTo(PRSN_ALC_RSLT_ID,Positive)" in person_scan
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_ALC_RSLT_ID:string,DRVR_ZIP:string>" in person_scan


@pytest.mark.parametrize("number", sorted(report.ANALYSES))
def test_plans(spark, tables, number):
    _, fn = report.ANALYSES[number]
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df = fn(tables)
    assert set(tracker.getJobIdsForGroup(None)) == before, "building the answer must not run a job"
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            # Partition expressions come first; an ordering first means none.
            first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
            assert " ASC" not in first and " DESC" not in first, line
