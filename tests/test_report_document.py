"""The combined report document against the individual answers."""

from __future__ import annotations

import glob
import json

from crashlens.plans import report, report_document
from crashlens.plans.jobs import analysis_report
from crashlens.sources.extracts import Extracts, load_crash_tables
from tests.test_edge_fixture import EXPECTED, FILES, _write


def test_report_row_holds_every_answer_in_order(spark, tmp_path):
    tables = load_crash_tables(spark, _write(tmp_path, FILES), fmt="csv", register=False)
    row = report_document.build_report(tables).collect()
    assert len(row) == 1
    doc = row[0].asDict(recursive=True)
    for n, expected in EXPECTED.items():
        value = doc[f"Analysis {n} result"]
        if n in report_document.SCALAR:
            assert value == expected[0][0]
        elif n in report_document.SINGLE_RECORD:
            assert (value["state"], value["count"]) == expected[0]
        else:
            got = [tuple(r.values()) for r in value]
            assert got == expected


def test_written_document_is_one_json_object_with_nulls(spark, tmp_path):
    headers = {name: text.splitlines()[0] + "\n" for name, text in FILES.items()}
    tables = load_crash_tables(spark, _write(tmp_path, headers), fmt="csv", register=False)
    out = str(tmp_path / "report")
    report_document.write_report(report_document.build_report(tables), out)
    lines = [line for p in glob.glob(f"{out}/*.json") for line in open(p)]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert list(doc) == [f"Analysis {n} result" for n in sorted(report.ANALYSES)]
    assert doc["Analysis 5 result"] is None and doc["Analysis 1 result"] == 0


def test_report_job_matches_answers(spark, data_root):
    source = f"{data_root}/sf0.01"
    doc = analysis_report(spark, source).collect()[0].asDict(recursive=True)
    tables = load_crash_tables(spark, source, register=False)
    for n, (_, fn) in report.ANALYSES.items():
        rows = [tuple(r) for r in fn(tables).collect()]
        value = doc[f"Analysis {n} result"]
        if n in report_document.SCALAR:
            assert [(value,)] == rows
        elif n in report_document.SINGLE_RECORD:
            assert [tuple(value.values())] == rows
        elif n == 7:
            assert sorted(map(repr, (tuple(r.values()) for r in value))) == sorted(map(repr, rows))
        else:
            assert [tuple(r.values()) for r in value] == rows


def test_text_extracts_are_parsed_once(spark, tmp_path, monkeypatch):
    """The rows have missing and repeated crash ids, and missing labels."""
    build, stored, plans = report_document.build_report, lambda: set(spark.sparkContext._jsc.getPersistentRDDs()), []
    monkeypatch.setattr(report_document, "build_report", lambda tables: plans.append(build(tables)) or plans[0])
    before = stored()
    doc = analysis_report(spark, Extracts(_write(tmp_path, FILES), "csv")).collect()[0].asDict(recursive=True)
    assert [tuple(r.values()) for r in doc["Analysis 7 result"]] == EXPECTED[7]
    assert [tuple(r.values()) for r in doc["Analysis 10 result"]] == EXPECTED[10]
    leaves = plans[0]._jdf.queryExecution().withCachedData().collectLeaves()
    scans = [leaves.apply(i).getClass().getSimpleName() for i in range(leaves.size())]
    assert scans.count("LogicalRelation") == 2, "charges and damages, which one analysis each reads"
    assert stored() == before, "nothing is kept after the report"
