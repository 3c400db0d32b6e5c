"""Approximate and sampling jobs on the test extracts, against exact answers
computed here."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.operators.versions import current_units
from crashlens.plans import jobs


@pytest.mark.parametrize("tag", ["sf0.01", "odd"])
def test_approx_distinct_crashes_within_five_percent(spark, data_root, tag):
    source = f"{data_root}/{tag}"
    got = {r.VEH_MAKE_ID: r.approx_crashes for r in jobs.approx_distinct_crashes_per_make(spark, source).collect()}
    units = spark.read.parquet(f"{source}/units.parquet")
    exact = {r.VEH_MAKE_ID: r.n for r in units.groupBy("VEH_MAKE_ID").agg(F.count_distinct("CRASH_ID").alias("n")).collect()}
    assert set(got) == set(exact)
    for make, n in exact.items():
        assert abs(got[make] - n) <= 0.05 * n


@pytest.mark.parametrize("tag", ["sf0.01", "odd"])
def test_frequent_zips_bounds(spark, data_root, tag):
    source = f"{data_root}/{tag}"
    got = {r.DRVR_ZIP: r.est_rows for r in jobs.approx_frequent_zips(spark, source).collect()}
    zips = [r.DRVR_ZIP for r in spark.read.parquet(f"{source}/primary_person.parquet")
            .where("DRVR_ZIP IS NOT NULL").select("DRVR_ZIP").collect()]
    truth, n = Counter(zips), len(zips)
    assert {z for z, c in truth.items() if c >= 0.01 * n} <= set(got)
    for z, est in got.items():
        assert truth[z] >= 0.005 * n and abs(est - truth[z]) <= 0.005 * n


@pytest.mark.parametrize("tag", ["sf0.01", "odd"])
def test_units_per_crash_quantiles(spark, data_root, tag):
    source = f"{data_root}/{tag}"
    got = {r.q: r.units_at_q for r in jobs.approx_units_per_crash_quantiles(spark, source).collect()}
    sizes = sorted(r.n for r in current_units(spark.read.parquet(f"{source}/units.parquet"))
                   .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n")).collect())
    c = len(sizes)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert got[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        target = math.ceil(q * c)
        ranks = [i + 1 for i, v in enumerate(sizes) if v == got[q]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * c


def test_sample_is_a_reproducible_subset(spark, data_root):
    source = f"{data_root}/sf0.01"
    a = jobs.sample_units_by_plate_state(spark, source)
    b = jobs.sample_units_by_plate_state(spark, source)
    rows = sorted(map(repr, a.collect()))
    assert rows == sorted(map(repr, b.collect()))
    units = spark.read.parquet(f"{source}/units.parquet").select(*a.columns)
    assert a.exceptAll(units).count() == 0
    n = units.count()
    assert abs(len(rows) - 0.01 * n) <= 5 * math.sqrt(0.01 * n)


def test_charge_categories_cover_every_text(spark, data_root):
    source = f"{data_root}/odd"
    out = jobs.charge_text_categories(spark, source)
    charges = spark.read.parquet(f"{source}/charges.parquet")
    assert out.agg(F.sum("count")).first()[0] == charges.count()
    assert out.where("category IS NULL").count() == 0
    speed = out.where(F.col("CHARGE").contains("SPEED")).where("category <> 'SPEEDING'")
    # Narratives start with their own charge; speed words later in the text do not decide.
    assert speed.where(~F.col("CHARGE").rlike(" - ")).count() == 0


def test_sample_does_not_depend_on_how_files_are_split(spark, data_root):
    folder, samples = f"{data_root}/sf0.01", []
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("128m", "100k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            samples.append(sorted(map(repr, jobs.sample_units_by_plate_state(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert samples[0] == samples[1] and samples[0]
