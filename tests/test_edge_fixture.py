"""The ten report analyses on a small hand-made fixture read from CSV, with
expected rows worked out by hand. The rows are made up for the test: they
pin down NULL crash ids, NULL and 'NA' labels, ties, leading zeros, case
variants and the many-to-many crash pairing."""

from __future__ import annotations

import pytest

from crashlens.plans import report
from crashlens.sources.extracts import MissingColumnError, load_crash_tables

UNITS = """CRASH_ID,UNIT_NBR,VEH_MAKE_ID,VEH_BODY_STYL_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,VEH_HNR_FL,TOT_INJRY_CNT,DEATH_CNT,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,1,FORD,PICKUP,RED,TX,N,0,1,DAMAGED 5,NA,NA
1,2,DODGE,"PASSENGER CAR, 4-DOOR",BLU,TX,Y,4,0,NA,NA,PROOF OF LIABILITY INSURANCE
2,1,HONDA,MOTORCYCLE,RED,98,N,1,0,NA,DAMAGED 6,NA
2,2,HONDA,POLICE MOTORCYCLE,NA,TX,N,1,0,NA,NA,NA
3,1,NA,NA,RED,NA,Y,1,0,NA,DAMAGED 7 HIGHEST,PROOF OF LIABILITY INSURANCE
4,1,FORD,PICKUP,RED,,N,0,3,DAMAGED 6,NA,PROOF OF LIABILITY INSURANCE
5,1,,VAN,BLU,OK,Y,2,0,,,
,1,YAMAHA,MOTORCYCLE,RED,TX,Y,0,0,NA,NA,NA
"""

PERSONS = """CRASH_ID,UNIT_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,PRSN_INJRY_SEV_ID,PRSN_AIRBAG_ID,PRSN_ALC_RSLT_ID,DEATH_CNT,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,1,DRIVER,MALE,WHITE,KILLED,NOT DEPLOYED,Positive,1,DRIVER LICENSE,Texas,78521
1,2,DRIVER,FEMALE,HISPANIC,INJURED,DEPLOYED,Negative,0,UNKNOWN,Texas,76010
2,1,DRIVER OF MOTORCYCLE TYPE VEHICLE,MALE,WHITE,KILLED,NOT DEPLOYED,Positive,3,OTHERS,Texas,02134
3,1,DRIVER,,WHITE,KILLED,NOT DEPLOYED,Positive,1,UNLICENSED,Ohio,
4,1,DRIVER,MALE,WHITE,KILLED,NOT DEPLOYED,POSITIVE,1,DRIVER LICENSE,Ohio,79936
4,1,PASSENGER,MALE,WHITE,KILLED,NOT DEPLOYED,NA,1,NA,NA,
4,1,PASSENGER,MALE,HISPANIC,KILLED,NOT DEPLOYED,NA,1,NA,NA,
5,1,DRIVER,UNKNOWN,,INJURED,NA,NA,0,,Texas,
"""

CHARGES = """CRASH_ID,UNIT_NBR,CHARGE
1,1,SPEEDING
1,2,FAIL TO CONTROL SPEED
2,1,UNSAFE SPEED
3,1,SPEEDING
3,1,speeding
4,1,SPEEDING
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY
1,NONE
1,NONE
2,NONE
3,NONE1
5,FENCE
"""

ENDORSEMENTS = "CRASH_ID,UNIT_NBR,DRVR_LIC_ENDORS_ID\n1,1,NONE\n"
RESTRICTIONS = "CRASH_ID,UNIT_NBR,DRVR_LIC_RESTRIC_ID\n1,1,CORRECTIVE LENSES\n"

FILES = {"units": UNITS, "primary_person": PERSONS, "charges": CHARGES, "damages": DAMAGES,
         "endorsements": ENDORSEMENTS, "restrictions": RESTRICTIONS}

EXPECTED = {
    1: [(1,)],
    2: [(2,)],
    3: [("FORD", 2), ("DODGE", 1)],
    4: [(2,)],
    5: [("Texas", 3)],
    6: [("DODGE", 1), ("NA", 1), (None, 1)],
    7: [("MOTORCYCLE", "WHITE", 1), ("NA", "WHITE", 1), ("PASSENGER CAR, 4-DOOR", "HISPANIC", 1),
        ("PICKUP", "WHITE", 3), ("POLICE MOTORCYCLE", "WHITE", 1), ("VAN", None, 1)],
    8: [("02134", 2), ("78521", 2)],
    9: [(2,)],
    10: [("DODGE", 2), ("FORD", 2), ("NA", 1)],
}

UNORDERED = {7}


def _write(folder, files):
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def fixture_tables(spark, tmp_path_factory):
    folder = _write(tmp_path_factory.mktemp("edge"), FILES)
    return load_crash_tables(spark, folder, fmt="csv", register=False)


@pytest.mark.parametrize("number", sorted(EXPECTED))
def test_analysis(fixture_tables, number):
    _, fn = report.ANALYSES[number]
    got = [tuple(r) for r in fn(fixture_tables).collect()]
    if number in UNORDERED:
        got = sorted(got, key=lambda r: (r[0] is None, r[0] or ""))
    assert got == EXPECTED[number]


def test_zip_codes_stay_text(fixture_tables):
    zips = {r[0] for r in fixture_tables["primary_person"].select("DRVR_ZIP").collect()}
    assert "02134" in zips and "NA" not in zips


def test_header_only_files(spark, tmp_path):
    headers = {name: text.splitlines()[0] + "\n" for name, text in FILES.items()}
    tables = load_crash_tables(spark, _write(tmp_path, headers), fmt="csv", register=False)
    for number, (_, fn) in report.ANALYSES.items():
        rows = [tuple(r) for r in fn(tables).collect()]
        if number in (1, 2, 4, 9):
            assert rows == [(0,)]
        else:
            assert rows == []


def test_missing_required_column_fails(spark, tmp_path):
    files = dict(FILES, units=UNITS.replace("VEH_MAKE_ID", "MAKE"))
    with pytest.raises(MissingColumnError):
        load_crash_tables(spark, _write(tmp_path, files), fmt="csv", register=False)


def test_csv_round_trip(spark, fixture_tables, tmp_path):
    from crashlens.sources import read_csv, write_result

    units = fixture_tables["units"]
    path = str(tmp_path / "units_out")
    units.write.option("header", True).csv(path)
    back = read_csv(spark, path, "units")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, units.collect()))
    assert "PASSENGER CAR, 4-DOOR" in {r[0] for r in back.select("VEH_BODY_STYL_ID").collect()}
    guessed = read_csv(spark, path)
    assert dict(guessed.dtypes)["CRASH_ID"] == "int" and guessed.count() == units.count()
    written = write_result(fixture_tables["primary_person"].select("DRVR_ZIP"), str(tmp_path), "zips")
    assert "02134" in {r[0] for r in spark.read.schema("DRVR_ZIP string").json(written).collect()}


def test_columns_bound_by_name_and_leniently_typed(spark, tmp_path):
    # Columns reordered, an extra column, and a label keyed into a counter.
    units = ("EXTRA,DEATH_CNT,CRASH_ID,VEH_MAKE_ID,VEH_BODY_STYL_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,VEH_HNR_FL,"
             "TOT_INJRY_CNT,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID\n"
             "x,UNKNOWN,7,FORD,VAN,RED,TX,N, 2 ,NA,NA,NA\n")
    tables = load_crash_tables(spark, _write(tmp_path, dict(FILES, units=units)), fmt="csv", register=False)
    row = tables["units"].collect()[0]
    assert row["CRASH_ID"] == 7 and row["DEATH_CNT"] is None and row["TOT_INJRY_CNT"] == 2
    assert row["EXTRA"] == "x"
    assert dict(tables["units"].dtypes)["CRASH_ID"] == "bigint"
