"""Operators without a plain-SQL answer, checked against brute force in
Python on rows the tests build, or against exact answers they bound."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.functions.charges import charge_category
from crashlens.functions.labels import lenient_int
from crashlens.operators import graph, risk_model, sketches, versions
from crashlens.operators.crash_joins import crash_product_counts
from crashlens.operators.versions import current_units, latest_versions
from crashlens.plans import  jobs


@pytest.mark.parametrize(
    "text, expected",
    [("98", 98), (" 98 ", 98), ("9.5", 9), ("5.", 5), (".", 0), ("-7", -7), ("+3", 3), ("-.", 0),
     ("TX", None), ("1e2", None), ("0x1F", None), ("1_0", None), ("+", None), ("", None), (None, None),
     ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648), ("0012", 12)],
)
def test_lenient_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(lenient_int("v")).first()[0] == expected


def test_crash_product_counts_equal_plain_join(spark):
    rng = random.Random(7)
    # Made-up rows: crash 1 is a hot crash with many rows on every side.
    a = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice(["x", "y", None])) for _ in range(300)]
    b = [(rng.choice([1, 1, 2, 4, None]), rng.choice(["p", None])) for _ in range(200)]
    c = [(rng.choice([1, 2, 3]),) for _ in range(50)]
    da = spark.createDataFrame(a, "CRASH_ID long, ka string")
    db = spark.createDataFrame(b, "CRASH_ID long, kb string")
    dc = spark.createDataFrame(c, "CRASH_ID long")
    got = {(r.ka, r.kb): r["count"] for r in
           crash_product_counts([(da, ["ka"]), (db, ["kb"]), (dc, [])]).collect()}
    want = Counter()
    for (ca, ka), (cb, kb), (cc,) in itertools.product(a, b, c):
        if ca is not None and ca == cb == cc:
            want[(ka, kb)] += 1
    assert got == dict(want)


def test_global_position_matches_a_single_ordering(spark):
    from crashlens.operators.counting import frequency, global_position

    rng = random.Random(11)
    # Made-up labels with many ties in count, and NULL.
    rows = [(rng.choice([None] + [f"m{i}" for i in range(3000)]),) for _ in range(60000)]
    counted = frequency(spark.createDataFrame(rows, "VEH_MAKE_ID string").repartition(9), "VEH_MAKE_ID")
    got = sorted((r.position, r.VEH_MAKE_ID, r["count"]) for r in global_position(counted, "VEH_MAKE_ID").collect())
    by_count = Counter(v for (v,) in rows)
    ordered = sorted(by_count.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert got == [(i + 1, make, n) for i, (make, n) in enumerate(ordered)]


def test_latest_versions(spark):
    rows = [  # made-up versions: a correction, an exact repeat, NULL keys
        (1, 1, "2021-01-01", "A"), (1, 1, "2021-03-01", "B"), (1, 1, "2021-03-01", "B"),
        (1, 2, "2021-01-01", "C"), (None, 1, "2021-05-01", "D"), (2, None, "2021-05-01", "E"),
    ]
    df = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR long, LOAD_TS string, v string").withColumn(
        "LOAD_TS", F.to_timestamp("LOAD_TS"))
    got = sorted((r.CRASH_ID, r.UNIT_NBR, r.v) for r in current_units(df).collect())
    assert got == [(1, 1, "B"), (1, 2, "C")]


def test_frequent_values_bounds(spark):
    rng = random.Random(3)
    # Made-up codes: a few heavy ones, a middle band and a long tail.
    values = ["A"] * 3000 + ["B"] * 800 + ["C"] * 120 + ["D"] * 70 + ["E"] * 40
    values += [f"t{rng.randrange(5000)}" for _ in range(6000)] + [None] * 100
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "z string").repartition(7)
    got = {r.z: r.est_rows for r in sketches.frequent_values(df, "z", support=0.01).collect()}
    truth = Counter(v for v in values if v is not None)
    n = sum(truth.values())
    for v, c in truth.items():
        if c >= 0.01 * n:
            assert v in got
    for v, est in got.items():
        assert truth[v] >= 0.005 * n
        assert abs(est - truth[v]) <= 0.005 * n


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(5)
    sizes = [1 + int(rng.expovariate(0.5)) for _ in range(5000)] + [900]
    df = spark.createDataFrame([(s,) for s in sizes], "n long")
    got = {r.q: r.value for r in sketches.approx_quantiles(df, "n", [0.5, 0.9, 0.99, 1.0]).collect()}
    ordered = sorted(sizes)
    count = len(ordered)
    assert got[1.0] == 900
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * count)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got[q]]
        assert min(abs(r - target) for r in ranks) <= 0.01 * count


def test_stratified_sample(spark):
    df = spark.range(200_000).select(F.col("id").alias("CRASH_ID"), (F.col("id") % 2).cast("string").alias("s"))
    row = [F.col("CRASH_ID")]
    a = sketches.stratified_sample(df, "s", 0.01, row, seed=11)
    counts = {r.s: r["count"] for r in a.groupBy("s").count().collect()}
    for c in counts.values():
        assert abs(c - 1000) <= 5 * math.sqrt(1000)
    assert sorted(r[0] for r in a.select("CRASH_ID").collect()) == sorted(
        r[0] for r in sketches.stratified_sample(df.repartition(7), "s", 0.01, row, seed=11).select("CRASH_ID").collect())
    over = sketches.stratified_sample(df, "s", 0.01, row, seed=11, fractions={"1": 0.1})
    counts = {r.s: r["count"] for r in over.groupBy("s").count().collect()}
    assert abs(counts["1"] - 10_000) <= 5 * math.sqrt(10_000)


def _brute_components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_item = {}
    for node, item in links:
        if node is None or item is None:
            continue
        find(node)
        by_item.setdefault(item, []).append(node)
    for nodes in by_item.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(9)
    # Made-up links, including a long chain that needs many rounds.
    links = [(i, f"chain{i}") for i in range(1, 60)] + [(i + 1, f"chain{i}") for i in range(1, 60)]
    links += [(rng.randrange(100, 400), f"v{rng.randrange(150)}") for _ in range(400)]
    links += [(None, "v1"), (5, None)]
    df = spark.createDataFrame(links, "CRASH_ID long, VIN string")
    truth = _brute_components(links)
    every = {r.CRASH_ID: r.component for r in graph.components(df, "CRASH_ID", "VIN", keep_singletons=True).collect()}
    assert every == truth
    sizes = Counter(truth.values())
    shared = {r.CRASH_ID: r.component for r in graph.components(df, "CRASH_ID", "VIN").collect()}
    assert shared == {n: c for n, c in truth.items() if sizes[c] >= 2}


def test_vehicle_crash_components_sizes(spark, data_root):
    out = jobs.vehicle_crash_components(spark, f"{data_root}/sf0.01")
    units = current_units(spark.read.parquet(f"{data_root}/sf0.01/units.parquet"))
    links = [(r.CRASH_ID, r.VIN) for r in units.where("VIN IS NOT NULL AND VIN <> 'UNKNOWN'")
             .select("CRASH_ID", "VIN").collect()]
    truth = _brute_components(links)
    sizes = Counter(truth.values())
    want = {(n, c, sizes[c]) for n, c in truth.items() if sizes[c] >= 2}
    assert {(r.CRASH_ID, r.component_id, r.component_size) for r in out.collect()} == want


@pytest.mark.parametrize(
    "text, category",
    [("SPEEDING", "SPEEDING"), (" speeding  ", "SPEEDING"), ("EXCESSIVE SPEED – SCHOOL ZONE", "SPEEDING"),
     ("SPEED NOT REASONABLE AND PRUDENT", "SPEEDING"), ("Speeding - 82 in 65", "SPEEDING"),
     ("NO INSURANCE", "INSURANCE"), ("FAILURE TO MAINTAIN FINANCIAL RESPONSIBILITY", "INSURANCE"),
     ("DWI - 2ND OFFENSE", "ALCOHOL OR DRUGS"), ("NO DRIVERS LICENSE", "LICENCE"),
     ("FAIL TO YIELD RIGHT OF WAY - STRUCK OF VEHICLE IN TO SPEED VEHICLE", "RIGHT OF WAY"),
     ("LEAVING THE SCENE OF AN ACCIDENT", "LEAVING THE SCENE"), ("RAN RED LIGHT", "SIGNALS AND SIGNS"),
     ("UNSAFE LANE CHANGE", "UNSAFE MANOEUVRE"), ("NO SEAT BELT", "SEAT BELT"),
     ("EXPIRED REGISTRATION", "REGISTRATION"), ("SOMETHING ELSE", "OTHER"), (None, "MISSING"), ("  ", "MISSING")],
)
def test_charge_category(spark, text, category):
    df = spark.createDataFrame([(text,)], "CHARGE string")
    assert df.select(charge_category("CHARGE")).first()[0] == category


def test_risk_model_learns_planted_signal(spark):
    rng = random.Random(1)
    persons, units = [], []
    for i in range(4000):
        # Made-up records: unbelted airbag state and age carry the risk.
        airbag = rng.choice(["NOT DEPLOYED", "DEPLOYED, FRONT"])
        age = rng.randrange(16, 90)
        p = 0.02 + (0.5 if airbag == "NOT DEPLOYED" and age > 60 else 0.0)
        sev = "KILLED" if rng.random() < p else "NOT INJURED"
        persons.append((i, 1, 1, "DRIVER", sev, age, "WHITE", "MALE", airbag, "NA", "DRIVER LICENSE",
                        "2022-01-01 00:00:00"))
        units.append((i, 1, "MOTOR VEHICLE", "PICKUP", "DAMAGED 2", "NA", 2015, "2022-01-01 00:00:00",
                      "2022-01-01 00:00:00"))
    p = spark.createDataFrame(persons, "CRASH_ID long, UNIT_NBR long, PRSN_NBR long, PRSN_TYPE_ID string, "
                              "PRSN_INJRY_SEV_ID string, PRSN_AGE int, PRSN_ETHNICITY_ID string, PRSN_GNDR_ID string, "
                              "PRSN_AIRBAG_ID string, PRSN_ALC_RSLT_ID string, DRVR_LIC_TYPE_ID string, LOAD_TS string"
                              ).withColumn("LOAD_TS", F.to_timestamp("LOAD_TS"))
    u = spark.createDataFrame(units, "CRASH_ID long, UNIT_NBR long, UNIT_DESC_ID string, VEH_BODY_STYL_ID string, "
                              "VEH_DMAG_SCL_1_ID string, FIN_RESP_TYPE_ID string, VEH_MOD_YEAR int, CRASH_TS string, "
                              "LOAD_TS string").withColumn("CRASH_TS", F.to_timestamp("CRASH_TS")).withColumn(
        "LOAD_TS", F.to_timestamp("LOAD_TS"))
    frame = risk_model.features(p, u).cache()
    model = risk_model.fit(frame)
    assert risk_model.held_out_auc(model, frame) > 0.8
    summary = risk_model.quality(p, u).first()
    assert summary.held_out_auc > 0.8 and summary.training_rows + summary.held_out_rows == 4000
    scored = risk_model.score(model, frame)
    assert scored.count() == 4000
    assert scored.where("risk < 0 OR risk > 1 OR risk IS NULL").count() == 0


def test_dates_do_not_depend_on_session_time_zone(spark, data_root):
    source = f"{data_root}/sf0.001"
    utc = sorted(map(repr, jobs.daily_crash_counts(spark, source).collect()))
    months = sorted(map(repr, jobs.monthly_top_makes(spark, source).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        assert sorted(map(repr, jobs.daily_crash_counts(spark, source).collect())) == utc
        assert sorted(map(repr, jobs.monthly_top_makes(spark, source).collect())) == months
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_versions_is_order_independent(spark, data_root):
    units = spark.read.parquet(f"{data_root}/odd/units.parquet")
    a = latest_versions(units, ["CRASH_ID", "UNIT_NBR"]).collect()
    b = latest_versions(units.repartition(5).orderBy(F.rand(3)), ["CRASH_ID", "UNIT_NBR"]).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_latest_values_come_from_the_latest_version_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 100)
    rng = random.Random(2)
    rows = {(rng.choice([None, *range(1500)]), rng.choice([None, 1, 2]), rng.choice([None, *range(1000)])) for _ in range(3000)}
    df = spark.createDataFrame([(c, u, t, rng.choice([None, 0, 1, 2])) for c, u, t in rows], "CRASH_ID long, UNIT_NBR long, t long, DEATH_CNT int")
    df = df.withColumn("LOAD_TS", F.timestamp_seconds("t"))
    got = versions.latest_values(df, versions.UNIT_KEY, "DEATH_CNT")
    want = versions.latest_versions(df, versions.UNIT_KEY).select(*versions.UNIT_KEY, "DEATH_CNT")
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert max(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()) < 200
