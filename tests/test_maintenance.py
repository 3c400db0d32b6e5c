"""Writing jobs: merges, monthly publishing, export, quarantine and clean
copies, on made-up rows and on the test extracts."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from crashlens.operators.versions import UNIT_KEY, current_units
from crashlens.plans import maintenance
from crashlens.sources import version_store
from crashlens.sources.extracts import EXTRACT_KEYS, load_crash_tables
from tests.conftest import normalise
from tests.test_edge_fixture import FILES, _write

SCHEMA = "CRASH_ID long, UNIT_NBR long, VEH_MAKE_ID string, LOAD_TS string"


def _units(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("LOAD_TS", F.to_timestamp("LOAD_TS"))


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def _makes(spark, path):
    return {(r.CRASH_ID, r.UNIT_NBR): r.VEH_MAKE_ID for r in version_store.read_versions(spark, path, UNIT_KEY).collect()}


def test_merging_batches(spark, scratch):
    path = f"{scratch}/versions"
    assert version_store.read_versions(spark, path, UNIT_KEY) is None
    version_store.merge_rows(path, _units(spark, [(c, u, "OLD", "2022-01-01") for c in range(1, 40) for u in (1, 2)]), UNIT_KEY)
    before = _files(path)
    batch = _units(spark, [
        (1, 1, "NEW", "2022-08-01"),      # newer: replaces
        (1, 1, "NEW", "2022-08-01"),      # exact repeat
        (2, 1, "STALE", "2021-06-01"),    # older than stored: ignored
        (99, 1, "INSERT", "2022-08-02"),  # new key
        (None, 1, "SKIP", "2022-08-03"),  # unkeyed: skipped
    ])
    version_store.merge_rows(path, batch, UNIT_KEY)
    got = _makes(spark, path)
    assert got[(1, 1)] == "NEW" and got[(2, 1)] == "OLD" and got[(99, 1)] == "INSERT" and len(got) == 79
    after = _files(path)
    assert before.items() <= after.items()
    written = spark.read.parquet(*{os.path.dirname(p) for p in after.keys() - before.keys()})
    assert written.count() == 3, "a merge writes its batch, not the table"
    version_store.merge_rows(path, batch, UNIT_KEY)
    assert _makes(spark, path) == got
    later = _units(spark, [(5, 5, "LATER", "2022-09-01")])
    version_store.merge_rows(path, later, UNIT_KEY, name=7)
    files = set(_files(path))
    version_store.merge_rows(path, later, UNIT_KEY, name=7)
    assert _makes(spark, path) == got | {(5, 5): "LATER"}
    assert len(_files(path)) == len(files), "a named batch takes the place of its first attempt"


def test_a_merge_that_breaks_off_leaves_the_table_as_it_was(spark, scratch):
    path = f"{scratch}/versions"
    version_store.merge_rows(path, _units(spark, [(1, 1, "OLD", "2022-01-01")]), UNIT_KEY)
    version_store.merge_rows(path, _units(spark, [(1, 1, "NEW", "2022-08-01"), (2, 1, "NEW", "2022-08-01")]), UNIT_KEY)
    # As if lost during the commit: files are in place, the mark of completion is not.
    broken = next(p for p in glob.glob(f"{path}/batch-*") if spark.read.parquet(p).count() == 2)
    os.remove(f"{broken}/_SUCCESS")
    assert _makes(spark, path) == {(1, 1): "OLD"}


def test_load_registers_every_extract(spark, data_root):
    tables = load_crash_tables(spark, f"{data_root}/sf0.001")
    assert set(tables) == {"units", "primary_person", "charges", "damages", "endorsements", "restrictions"}
    for name, df in tables.items():
        assert spark.table(name).count() == df.count()
    types = dict(tables["units"].dtypes)
    assert types["CRASH_ID"] == "bigint" and types["DEATH_CNT"] == "int" and types["VEH_LIC_STATE_ID"] == "string"


def test_publish_rewrites_only_changed_months(spark, data_root, scratch):
    units = spark.read.parquet(f"{data_root}/sf0.001/units.parquet")
    path = f"{scratch}/by_month"
    first = normalise(maintenance.publish_units_by_month(spark, units, path).collect())
    files = _files(path)
    second = normalise(maintenance.publish_units_by_month(spark, units, path).collect())
    assert second == first and _files(path) == files
    month = units.select(F.trunc(F.to_date("CRASH_TS"), "month").alias("m")).first()["m"]
    changed = units.withColumn(
        "VEH_MAKE_ID",
        F.when(F.trunc(F.to_date("CRASH_TS"), "month") == F.lit(month), F.lit("CHANGED")).otherwise(F.col("VEH_MAKE_ID")),
    )
    maintenance.publish_units_by_month(spark, changed, path)
    now = _files(path)
    moved = {os.path.dirname(p) for p in set(now) | set(files) if now.get(p) != files.get(p)}
    assert moved == {f"{path}/crash_month={month}"}
    published = spark.read.parquet(path)
    assert published.where(F.col("VEH_MAKE_ID") == "CHANGED").count() == current_units(changed).where(
        F.col("VEH_MAKE_ID") == "CHANGED").count()


def test_publish_empties_a_month_that_a_correction_left(spark, scratch):
    rows = lambda *made: spark.createDataFrame(made, "CRASH_ID long, UNIT_NBR long, CRASH_TS string, LOAD_TS string").withColumns(
        {c: F.to_timestamp(c) for c in ("CRASH_TS", "LOAD_TS")})
    old = [(1, 1, "2022-01-05", "2022-02-01"), (2, 1, "2022-03-05", "2022-04-01")]
    maintenance.publish_units_by_month(spark, rows(*old), scratch)
    kept = {p: t for p, t in _files(scratch).items() if "2022-03" in p}
    moved = (1, 1, "2022-02-05", "2022-05-01")
    counts = maintenance.publish_units_by_month(spark, rows(*old, moved), scratch).collect()
    assert {(str(r.crash_month), r.units) for r in counts} == {("2022-02-01", 1), ("2022-03-01", 1)}
    assert kept.items() <= _files(scratch).items()


def test_writing_jobs_accept_empty_extracts(spark, data_root, scratch):
    units = spark.read.parquet(f"{data_root}/sf0.001/units.parquet").limit(0)
    assert maintenance.publish_units_by_month(spark, units, f"{scratch}/by_month").count() == 0
    assert maintenance.write_current_versions(units, UNIT_KEY, f"{scratch}/current").count() == 0
    tables = load_crash_tables(spark, f"{data_root}/sf0.001", register=False)
    empty = {name: df.limit(0) for name, df in tables.items()}
    stats = maintenance.clean_extracts(spark, empty, f"{scratch}/clean").collect()
    assert len(stats) == 6 and all(r.rows_in == 0 and r.rows_out == 0 for r in stats)


def test_export_round_trip_keeps_nulls(spark, tmp_path):
    from crashlens.plans import report

    tables = load_crash_tables(spark, _write(tmp_path, FILES), fmt="csv", register=False)
    answers = {n: (name, fn(tables)) for n, (name, fn) in report.ANALYSES.items()}
    out = str(tmp_path / "export")
    counts = {r.analysis: r.rows_written for r in maintenance.export_answers(spark, answers, out).collect()}
    for n, (name, df) in answers.items():
        back = spark.read.schema(df.schema).json(f"{out}/{name}")
        assert normalise(back.collect()) == normalise(df.collect())
        assert counts[n] == df.count()
    lines = [json.loads(x) for p in glob.glob(f"{out}/makes_ranked_3_to_5_by_casualty_units/*.json")
             for x in open(p)]
    assert {"VEH_MAKE_ID": None, "count": 1} in lines
    maintenance.export_answers(spark, answers, out)  # overwriting an earlier export
    assert spark.read.json(f"{out}/motorcycle_crashes").count() == 1


def test_quarantine_passes_the_rest_unchanged(spark, data_root, scratch):
    tables = load_crash_tables(spark, f"{data_root}/odd", register=False)
    maintenance.quarantine_unkeyed(tables, scratch)
    for name, df in tables.items():
        bad = spark.read.parquet(f"{scratch}/quarantine/{name}")
        passed = spark.read.parquet(f"{scratch}/passed/{name}")
        assert bad.where("reason IS NULL").count() == 0
        assert normalise(passed.union(bad.drop("reason")).collect()) == normalise(df.collect())
        assert all(passed.where(F.col(k).isNull()).count() == 0 for k in EXTRACT_KEYS[name])


def test_clean_extracts_accounts_for_every_row(spark, data_root, scratch):
    tables = load_crash_tables(spark, f"{data_root}/odd", register=False)
    for r in maintenance.clean_extracts(spark, tables, scratch).collect():
        assert r.rows_in == r.unkeyed + r.repeated + r.superseded + r.rows_out
        assert min(r.unkeyed, r.repeated, r.superseded, r.rows_out) >= 0
        assert spark.read.parquet(f"{scratch}/clean/{r.table_name}").count() == r.rows_out
