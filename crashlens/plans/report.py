"""The ten report analyses.

Each analysis takes raw extract DataFrames (rows as given: repeats and
corrections included, as the report has always counted them) and returns
a lazy DataFrame. The rules are those of the report job, which do not
always match the questions' titles: analysis 1 tests one person row's death
counter, analyses 3, 7, 8 and 10 pair every person with every vehicle of
the crash. ``crashlens.plans.vehicle_level`` holds the questions as their
titles put them.

Each ``*_SQL`` constant states the same answer in plain SQL over tables
registered under their extract names (plain joins, no pre-aggregation); the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import (
    count_distinct_keys,
    first_per_group,
    frequency,
    rank_range,
    top_k,
)
from crashlens.operators.crash_joins import crash_product_counts, crashes_in_both, keep_listed

TOP_COLOURS = 10
TOP_STATES = 25


def male_deaths_over_two_crashes(persons: DataFrame, threshold: int = 2) -> DataFrame:
    """Analysis 1: crashes with a person row that is 'MALE' and whose own
    death counter exceeds ``threshold``. A NULL crash id counts once."""
    hits = persons.where(L.is_male() & (F.col("DEATH_CNT") > threshold))
    return count_distinct_keys(hits, "CRASH_ID")


MALE_DEATHS_OVER_TWO_CRASHES_SQL = """
SELECT count(*) AS count FROM (
  SELECT DISTINCT CRASH_ID FROM primary_person
  WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2)
"""


def motorcycle_crashes(units: DataFrame) -> DataFrame:
    """Analysis 2: crashes with a unit whose body style contains
    'MOTORCYCLE' (case-sensitive). A NULL crash id counts once."""
    return count_distinct_keys(units.where(L.is_motorcycle()), "CRASH_ID")


MOTORCYCLE_CRASHES_SQL = """
SELECT count(*) AS count FROM (
  SELECT DISTINCT CRASH_ID FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%')
"""


def top_makes_killed_driver_no_airbag(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Analysis 3: makes by (vehicle, killed unprotected driver) pairs in the
    same crash -- every vehicle of the crash is credited. Makes 'NA' and
    NULL are left out."""
    drivers = persons.where(L.killed_driver_no_airbag()).select("CRASH_ID")
    makes = units.where(F.col("VEH_MAKE_ID") != "NA").select("CRASH_ID", "VEH_MAKE_ID")
    counted = crash_product_counts([(makes, ["VEH_MAKE_ID"]), (drivers, [])])
    return top_k(counted, "VEH_MAKE_ID", k)


TOP_MAKES_KILLED_DRIVER_NO_AIRBAG_SQL = """
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.DEATH_CNT > 0
  AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


def hit_and_run_licensed_crashes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Analysis 4: crashes with a hit-and-run unit and any person whose
    licence type is known (not necessarily of that unit)."""
    hnr = units.where(F.col("VEH_HNR_FL") == "Y")
    licensed = persons.where(L.is_licensed())
    return crashes_in_both(hnr, licensed).agg(F.count(F.lit(1)).alias("count"))


HIT_AND_RUN_LICENSED_CRASHES_SQL = """
SELECT count(*) AS count FROM (
  SELECT DISTINCT u.CRASH_ID FROM units u
  WHERE u.VEH_HNR_FL = 'Y' AND u.CRASH_ID IS NOT NULL
    AND EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID
                AND p.DRVR_LIC_TYPE_ID IS NOT NULL AND p.DRVR_LIC_TYPE_ID NOT IN ('NA', 'UNKNOWN')))
"""


def top_licence_state_non_female(persons: DataFrame) -> DataFrame:
    """Analysis 5: the driver licence state with most person rows whose
    gender is neither 'FEMALE' nor NULL; no row when none qualifies."""
    kept = persons.where(F.col("PRSN_GNDR_ID").isNotNull() & (F.col("PRSN_GNDR_ID") != "FEMALE"))
    best = top_k(frequency(kept, "DRVR_LIC_STATE_ID"), "DRVR_LIC_STATE_ID", 1)
    return best.select(F.col("DRVR_LIC_STATE_ID").alias("state"), "count")


TOP_LICENCE_STATE_NON_FEMALE_SQL = """
SELECT DRVR_LIC_STATE_ID AS state, count(*) AS count FROM primary_person
WHERE PRSN_GNDR_ID IS NOT NULL AND PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, state ASC NULLS LAST LIMIT 1
"""


def makes_ranked_3_to_5_by_casualty_units(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Analysis 6: makes in positions ``first``..``last`` by number of units
    with any injury or death; 'NA' and NULL are ranked as makes."""
    counted = frequency(units.where(L.with_casualty()), "VEH_MAKE_ID")
    return rank_range(counted, "VEH_MAKE_ID", first, last)


MAKES_RANKED_3_TO_5_BY_CASUALTY_UNITS_SQL = """
SELECT VEH_MAKE_ID, count(*) AS count FROM units
WHERE TOT_INJRY_CNT > 0 OR DEATH_CNT > 0
GROUP BY VEH_MAKE_ID
ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 3 OFFSET 2
"""


def body_style_ethnicity_pair_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """(person, vehicle) pairs of the same crash per body style and
    ethnicity, NULL a value on both sides."""
    return crash_product_counts(
        [
            (units.select("CRASH_ID", "VEH_BODY_STYL_ID"), ["VEH_BODY_STYL_ID"]),
            (persons.select("CRASH_ID", "PRSN_ETHNICITY_ID"), ["PRSN_ETHNICITY_ID"]),
        ]
    )


BODY_STYLE_ETHNICITY_PAIR_COUNTS_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
"""


def top_ethnicity_per_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Analysis 7: for each body style, the ethnicity with most (person,
    vehicle) pairs sharing a crash; ties by ethnicity ascending, NULL last."""
    pairs = body_style_ethnicity_pair_counts(units, persons)
    return first_per_group(pairs, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_PER_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY count DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn
  FROM (""" + BODY_STYLE_ETHNICITY_PAIR_COUNTS_SQL + """))
WHERE rn = 1
"""


def top_zips_alcohol_positive(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Analysis 8: postal codes by (alcohol 'Positive' person, vehicle) pairs
    in the same crash; codes compared as exact text."""
    positive = persons.where((F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull())
    counted = crash_product_counts(
        [(positive.select("CRASH_ID", "DRVR_ZIP"), ["DRVR_ZIP"]), (units.select("CRASH_ID"), [])]
    )
    return top_k(counted, "DRVR_ZIP", k)


TOP_ZIPS_ALCOHOL_POSITIVE_SQL = """
SELECT p.DRVR_ZIP, count(*) AS count
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP IS NOT NULL
GROUP BY p.DRVR_ZIP ORDER BY count DESC, p.DRVR_ZIP ASC LIMIT 5
"""


def severe_damage_no_property_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Analysis 9: crashes with a heavily damaged unit (insurance tested on
    the second scale only) and a damages entry 'NONE' or 'NONE1'."""
    severe = units.where(L.severe_damage_report_rule())
    none = damages.where(L.no_property_damage())
    return crashes_in_both(severe, none).agg(F.count(F.lit(1)).alias("count"))


SEVERE_DAMAGE_NO_PROPERTY_CRASHES_SQL = """
SELECT count(*) AS count FROM (
  SELECT DISTINCT u.CRASH_ID FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
  WHERE d.DAMAGED_PROPERTY IN ('NONE', 'NONE1')
    AND (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
         OR (u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
             AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE')))
"""


def top_vehicle_colors(units: DataFrame, k: int = TOP_COLOURS) -> DataFrame:
    """The ``k`` most frequent vehicle colours, 'NA' and NULL left out."""
    kept = units.where(F.col("VEH_COLOR_ID") != "NA")
    return top_k(frequency(kept, "VEH_COLOR_ID"), "VEH_COLOR_ID", k)


TOP_VEHICLE_COLORS_SQL = """
SELECT VEH_COLOR_ID, count(*) AS count FROM units
WHERE VEH_COLOR_ID <> 'NA'
GROUP BY VEH_COLOR_ID ORDER BY count DESC, VEH_COLOR_ID ASC LIMIT 10
"""


def top_plate_states(units: DataFrame, k: int = TOP_STATES) -> DataFrame:
    """The ``k`` most frequent plate state values that are not numbers under
    the lenient integer reading; NULL is such a value and forms a group."""
    kept = units.where(L.lenient_int("VEH_LIC_STATE_ID").isNull())
    return top_k(frequency(kept, "VEH_LIC_STATE_ID"), "VEH_LIC_STATE_ID", k)


# DuckDB form of the lenient integer reading of VEH_LIC_STATE_ID.
LENIENT_STATE_INT_SQL = """
CASE WHEN regexp_matches(regexp_replace(VEH_LIC_STATE_ID, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]*([.][0-9]*)?$')
      AND regexp_matches(VEH_LIC_STATE_ID, '[0-9.]')
     THEN TRY_CAST(regexp_extract(regexp_replace(VEH_LIC_STATE_ID, '^\\s+|\\s+$', '', 'g'), '^([+-]?)', 1)
                   || '0' ||
                   regexp_extract(regexp_replace(VEH_LIC_STATE_ID, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]*)', 1)
                   AS INTEGER)
END
"""

TOP_PLATE_STATES_SQL = """
SELECT VEH_LIC_STATE_ID, count(*) AS count FROM units
WHERE (""" + LENIENT_STATE_INT_SQL + """) IS NULL
GROUP BY VEH_LIC_STATE_ID ORDER BY count DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""


def units_in_top_colors_and_states(units: DataFrame) -> DataFrame:
    """Units whose colour and plate state are both on the frequent lists
    used by analysis 10, restricted by broadcast semi-joins (each list holds
    at most 10 or 25 values)."""
    colours = top_vehicle_colors(units)
    states = top_plate_states(units)
    return keep_listed(keep_listed(units, "VEH_COLOR_ID", colours), "VEH_LIC_STATE_ID", states)


def count_units_in_top_colors_and_states(units: DataFrame) -> DataFrame:
    """One row: units on both frequent lists, and their distinct crashes
    (NULL counting as one value)."""
    kept = units_in_top_colors_and_states(units)
    return kept.agg(
        F.count(F.lit(1)).alias("units"),
        (F.count_distinct("CRASH_ID") + F.max(F.col("CRASH_ID").isNull().cast("long"))).alias("crashes"),
    ).select("units", F.coalesce("crashes", F.lit(0)).cast("long").alias("crashes"))


UNITS_IN_TOP_COLORS_AND_STATES_SQL = """
SELECT count(*) AS units, count(DISTINCT CRASH_ID) + coalesce(max((CRASH_ID IS NULL)::INT), 0) AS crashes
FROM units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM (""" + TOP_VEHICLE_COLORS_SQL + """))
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM (""" + TOP_PLATE_STATES_SQL + """))
"""


def top_makes_speeding_licensed(units: DataFrame, persons: DataFrame, charges: DataFrame,
                                k: int = 5) -> DataFrame:
    """Analysis 10: makes by (speeding charge, licensed person, vehicle)
    triples of the same crash, counting only vehicles with a top-10 colour
    and a top-25 non-numeric plate state (both lists over all units).
    'NA' and NULL makes are ranked."""
    vehicles = units_in_top_colors_and_states(units).select("CRASH_ID", "VEH_MAKE_ID")
    speeding = charges.where(L.mentions_speed()).select("CRASH_ID")
    licensed = persons.where(L.is_licensed()).select("CRASH_ID")
    counted = crash_product_counts([(vehicles, ["VEH_MAKE_ID"]), (speeding, []), (licensed, [])])
    return top_k(counted, "VEH_MAKE_ID", k)


TOP_MAKES_SPEEDING_LICENSED_SQL = """
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM charges c JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID
     JOIN units u ON u.CRASH_ID = c.CRASH_ID
WHERE c.CHARGE LIKE '%SPEED%'
  AND p.DRVR_LIC_TYPE_ID IS NOT NULL AND p.DRVR_LIC_TYPE_ID NOT IN ('NA', 'UNKNOWN')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM (""" + TOP_VEHICLE_COLORS_SQL + """))
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM (""" + TOP_PLATE_STATES_SQL + """))
GROUP BY u.VEH_MAKE_ID ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


# Records each exported answer holds: one row per row of the answer.
EXPORT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {n}::INTEGER AS analysis, count(*) AS rows_written FROM ({sql})"
    for n, sql in enumerate(
        [
            MALE_DEATHS_OVER_TWO_CRASHES_SQL, MOTORCYCLE_CRASHES_SQL, TOP_MAKES_KILLED_DRIVER_NO_AIRBAG_SQL,
            HIT_AND_RUN_LICENSED_CRASHES_SQL, TOP_LICENCE_STATE_NON_FEMALE_SQL,
            MAKES_RANKED_3_TO_5_BY_CASUALTY_UNITS_SQL, TOP_ETHNICITY_PER_BODY_STYLE_SQL,
            TOP_ZIPS_ALCOHOL_POSITIVE_SQL, SEVERE_DAMAGE_NO_PROPERTY_CRASHES_SQL, TOP_MAKES_SPEEDING_LICENSED_SQL,
        ],
        start=1,
    )
)

# Analysis number -> (name, function of the extracts dict).
ANALYSES = {
    1: ("male_deaths_over_two_crashes", lambda t: male_deaths_over_two_crashes(t["primary_person"])),
    2: ("motorcycle_crashes", lambda t: motorcycle_crashes(t["units"])),
    3: ("top_makes_killed_driver_no_airbag",
        lambda t: top_makes_killed_driver_no_airbag(t["units"], t["primary_person"])),
    4: ("hit_and_run_licensed_crashes", lambda t: hit_and_run_licensed_crashes(t["units"], t["primary_person"])),
    5: ("top_licence_state_non_female", lambda t: top_licence_state_non_female(t["primary_person"])),
    6: ("makes_ranked_3_to_5_by_casualty_units", lambda t: makes_ranked_3_to_5_by_casualty_units(t["units"])),
    7: ("top_ethnicity_per_body_style", lambda t: top_ethnicity_per_body_style(t["units"], t["primary_person"])),
    8: ("top_zips_alcohol_positive", lambda t: top_zips_alcohol_positive(t["units"], t["primary_person"])),
    9: ("severe_damage_no_property_crashes", lambda t: severe_damage_no_property_crashes(t["units"], t["damages"])),
    10: ("top_makes_speeding_licensed",
         lambda t: top_makes_speeding_licensed(t["units"], t["primary_person"], t["charges"])),
}
