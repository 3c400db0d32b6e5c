"""Streaming jobs fed with extract files that arrive in several steps, with
the stream stopped and restarted between steps."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crashlens.operators.versions import UNIT_KEY, current_persons, current_units
from crashlens.plans.exploration import make_frequency
from crashlens.sources.extracts import extract_schema
from crashlens.sources.version_store import read_versions
from crashlens.streaming import pipelines as P
from tests.conftest import normalise


def _arrive(source: str, inbox: str, table: str, parts: int, step: int) -> None:
    """Copy the ``step``-th of ``parts`` slices (in stored, i.e. arrival,
    order) of an extract into the watched folder ``inbox/<table>.parquet``."""
    data = pq.read_table(f"{source}/{table}.parquet")
    size = -(-data.num_rows // parts)
    folder = f"{inbox}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    pq.write_table(data.slice(step * size, size), f"{folder}/part-{step:03d}.parquet")


def _restarted(spark, source, scratch, tables, run, parts=3):
    """Deliver the extract in ``parts`` steps, running the stream after
    each step and once more with nothing new."""
    inbox = f"{scratch}/inbox"
    for step in range(parts):
        for t in tables:
            _arrive(source, inbox, t, parts, step)
        run(inbox)
    run(inbox)
    return inbox


def _deliver(spark, scratch: str, inbox: str, table: str, name: str, rows: list[dict]) -> None:
    """Write made-up rows of ``table`` as one Parquet file, then move it into
    the watched folder in one step, as an arriving file would appear."""
    schema = extract_schema(table)
    base = {f.name: None for f in schema.fields}
    stage = f"{scratch}/stage/{table}-{name}"
    spark.createDataFrame([dict(base, **r) for r in rows], schema).coalesce(1).write.parquet(stage)
    os.makedirs(f"{inbox}/{table}.parquet", exist_ok=True)
    part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
    os.replace(f"{stage}/{part}", f"{inbox}/{table}.parquet/{name}.parquet")


def test_ingest_exactly_once(spark, data_root, scratch):
    source = f"{data_root}/odd"
    target, cp = f"{scratch}/t", f"{scratch}/cp"
    _restarted(spark, source, scratch, ["units"],
               lambda inbox: P.ingest(P.read_stream(spark, inbox, "units", max_files=1), target, cp))
    want = spark.read.parquet(f"{source}/units.parquet")
    assert normalise(spark.read.parquet(target).collect()) == normalise(want.collect())


def test_current_versions_from_stream(spark, data_root, scratch):
    source = f"{data_root}/odd"
    target, cp = f"{scratch}/t", f"{scratch}/cp"
    _restarted(spark, source, scratch, ["units"],
               lambda inbox: P.keep_current_versions(P.read_stream(spark, inbox, "units"), target, cp))
    want = current_units(spark.read.parquet(f"{source}/units.parquet"))
    got = read_versions(spark, target, UNIT_KEY).select(*want.columns)
    assert normalise(got.collect()) == normalise(want.collect())


def test_older_row_never_replaces_newer(spark, scratch):
    target, inbox = f"{scratch}/t", f"{scratch}/in"

    def deliver(name, rows):
        _deliver(spark, scratch, inbox, "units", name, rows)

    import datetime as dt

    new, old = dt.datetime(2023, 1, 2), dt.datetime(2022, 1, 2)
    deliver("a", [dict(CRASH_ID=1, UNIT_NBR=1, VEH_MAKE_ID="NEW", LOAD_TS=new, CRASH_TS=old)])
    P.keep_current_versions(P.read_stream(spark, inbox, "units"), target, f"{scratch}/cp")
    deliver("b", [dict(CRASH_ID=1, UNIT_NBR=1, VEH_MAKE_ID="OLD", LOAD_TS=old, CRASH_TS=old)])
    P.keep_current_versions(P.read_stream(spark, inbox, "units"), target, f"{scratch}/cp")
    assert [r.VEH_MAKE_ID for r in read_versions(spark, target, UNIT_KEY).collect()] == ["NEW"]


def test_alerts_once_per_key(spark, data_root, scratch):
    source = f"{data_root}/odd"
    target, cp = f"{scratch}/t", f"{scratch}/cp"
    keys = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    _restarted(spark, source, scratch, ["primary_person"], lambda inbox: P.first_alerts(
        P.read_stream(spark, inbox, "primary_person"), F.col("PRSN_INJRY_SEV_ID") == "KILLED", keys, target, cp))
    got = P.read_alerts(spark, target, keys)
    assert got.count() == got.select(*keys).distinct().count()
    persons = spark.read.parquet(f"{source}/primary_person.parquet")
    want = (persons.where((F.col("PRSN_INJRY_SEV_ID") == "KILLED") & F.col("CRASH_ID").isNotNull()
                          & F.col("UNIT_NBR").isNotNull() & F.col("PRSN_NBR").isNotNull())
            .groupBy(*keys).agg(F.min("LOAD_TS").alias("alert_load_ts")))
    assert normalise(got.select(*keys, "alert_load_ts").collect()) == normalise(want.collect())


def test_dedupe_and_running_counts(spark, data_root, scratch):
    source = f"{data_root}/odd"

    def run(inbox):
        P.drop_repeats(P.read_stream(spark, inbox, "primary_person"), f"{scratch}/d", f"{scratch}/dcp")
        P.running_counts(P.count_per_make(P.read_stream(spark, inbox, "units")), f"{scratch}/m", f"{scratch}/mcp")

    _restarted(spark, source, scratch, ["units", "primary_person"], run)
    persons = spark.read.parquet(f"{source}/primary_person.parquet")
    assert normalise(spark.read.parquet(f"{scratch}/d").select(*persons.columns).collect()) == normalise(persons.distinct().collect())
    units = spark.read.parquet(f"{source}/units.parquet")
    assert normalise(spark.read.parquet(f"{scratch}/m").collect()) == normalise(make_frequency(units).collect())
    assert current_persons(persons).count() <= persons.distinct().count()


def test_daily_counts_close_days_and_drop_late_rows(spark, scratch):
    import datetime as dt

    inbox = f"{scratch}/in"
    day = dt.datetime(2022, 1, 1, 12)
    # The day closes in the third batch (the watermark passes its end); the
    # late row comes in the fourth and is dropped.
    steps = [[day] * 3, [day + dt.timedelta(days=40)] * 2, [day + dt.timedelta(days=35)],
             [day, day + dt.timedelta(days=36)]]
    for i, times in enumerate(steps):
        _deliver(spark, scratch, inbox, "units", f"p{i}",
                 [dict(CRASH_ID=i * 10 + j, UNIT_NBR=1, CRASH_TS=t, LOAD_TS=t) for j, t in enumerate(times)])
    P.ingest(P.daily_counts_watermarked(P.read_stream(spark, inbox, "units", max_files=1)),
             f"{scratch}/t", f"{scratch}/cp")
    got = [(r.crash_date, r.units) for r in spark.read.parquet(f"{scratch}/t").collect()]
    assert got == [(dt.date(2022, 1, 1), 3)]


def test_charges_join_within_gap(spark, scratch):
    import datetime as dt

    inbox = f"{scratch}/in"
    t0 = dt.datetime(2022, 3, 1)
    for table, rows in {
        "units": [dict(CRASH_ID=1, UNIT_NBR=1, VEH_MAKE_ID="FORD", LOAD_TS=t0, CRASH_TS=t0),
                  dict(CRASH_ID=2, UNIT_NBR=1, VEH_MAKE_ID="KIA", LOAD_TS=t0, CRASH_TS=t0)],
        "charges": [dict(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1, CHARGE="SPEEDING", LOAD_TS=t0 + dt.timedelta(days=2)),
                    dict(CRASH_ID=2, UNIT_NBR=1, PRSN_NBR=1, CHARGE="LATE", LOAD_TS=t0 + dt.timedelta(days=45)),
                    dict(CRASH_ID=3, UNIT_NBR=1, PRSN_NBR=1, CHARGE="NO UNIT", LOAD_TS=t0)],
    }.items():
        _deliver(spark, scratch, inbox, table, "p0", rows)
    joined = P.charges_with_units(P.read_stream(spark, inbox, "charges"), P.read_stream(spark, inbox, "units"))
    P.ingest(joined, f"{scratch}/t", f"{scratch}/cp")
    got = [(r.CRASH_ID, r.CHARGE, r.VEH_MAKE_ID) for r in spark.read.parquet(f"{scratch}/t").collect()]
    assert got == [(1, "SPEEDING", "FORD")]


def test_jobs_before_anything_arrives(spark, scratch):
    from crashlens.streaming import jobs as stream_jobs

    for table in ("units", "primary_person", "charges"):
        os.makedirs(f"{scratch}/{table}.parquet")
    for fn in (stream_jobs.stream_ingest_units, stream_jobs.stream_dedupe_persons,
               stream_jobs.stream_fatality_alerts, stream_jobs.stream_charges_with_units,
               stream_jobs.stream_latest_unit_versions, stream_jobs.stream_make_counts):
        assert fn(spark, scratch).count() == 0


def test_hourly_arrivals_count_every_row(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"

    def run(inbox):
        streams = {t: P.read_stream(spark, inbox, t) for t in ("units", "primary_person")}
        P.running_counts(P.hourly_arrivals(streams), f"{scratch}/h", f"{scratch}/hcp")

    _restarted(spark, source, scratch, ["units", "primary_person"], run)
    got = spark.read.parquet(f"{scratch}/h")
    total = {r.table_name: r.n for r in got.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    assert total == {"units": spark.read.parquet(f"{source}/units.parquet").count(),
                     "primary_person": spark.read.parquet(f"{source}/primary_person.parquet").count()}


def test_alert_takes_an_earlier_time_that_comes_late(spark, scratch):
    import datetime as dt

    inbox, target = f"{scratch}/in", f"{scratch}/t"
    person = dict(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1, PRSN_INJRY_SEV_ID="KILLED")
    keys = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    for name, day in (("a", 20), ("b", 10), ("c", 25), ("d", 10)):
        _deliver(spark, scratch, inbox, "primary_person", name, [dict(person, LOAD_TS=dt.datetime(2023, 5, day))])
        P.first_alerts(P.read_stream(spark, inbox, "primary_person"), F.col("PRSN_INJRY_SEV_ID") == "KILLED", keys, target, f"{scratch}/cp")
    assert [r.alert_load_ts for r in P.read_alerts(spark, target, keys).collect()] == [dt.datetime(2023, 5, 10)]
    # Only the first row and the earlier one raised or changed the alert.
    assert spark.read.parquet(target).count() == 2


def test_rows_that_differ_by_microseconds_are_no_repeats(spark, scratch):
    import datetime as dt

    inbox, target = f"{scratch}/in", f"{scratch}/t"
    first = dict(CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1, LOAD_TS=dt.datetime(2023, 5, 1, 0, 0, 0, 100))
    second = dict(first, LOAD_TS=dt.datetime(2023, 5, 1, 0, 0, 0, 600))
    for name, rows in (("a", [first, first]), ("b", [second, first]), ("c", [second, dict(first, LOAD_TS=dt.datetime(2023, 4, 1))])):
        _deliver(spark, scratch, inbox, "primary_person", name, rows)
        P.drop_repeats(P.read_stream(spark, inbox, "primary_person"), target, f"{scratch}/cp")
    assert spark.read.parquet(target).count() == 3
