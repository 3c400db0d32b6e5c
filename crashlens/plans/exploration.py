"""Frequency tables, rankings and per-label profiles.

These are the building blocks the report inspects (body styles, colour and
plate-state lists, make rankings) and the per-label profiles that analysts
use next to it. All are single aggregations with map-side partial
aggregation; rankings are numbered after aggregation, so the numbered
table is bounded by the label vocabulary, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import (
    count_rows,
    distinct_values,
    global_position,
    frequency,
    most_common_per_group,
    with_position,
)
from crashlens.operators.crash_joins import per_crash_counts
from crashlens.operators.versions import UNIT_KEY, current_persons, current_units
from crashlens.plans.report import LENIENT_STATE_INT_SQL
from crashlens.plans.vehicle_level import CURRENT_PERSONS_SQL, CURRENT_UNITS_SQL


def make_frequency(units: DataFrame) -> DataFrame:
    """Rows per vehicle make over the raw extract, NULL a group."""
    return frequency(units, "VEH_MAKE_ID")


MAKE_FREQUENCY_SQL = "SELECT VEH_MAKE_ID, count(*) AS count FROM units GROUP BY VEH_MAKE_ID"


def distinct_body_styles(units: DataFrame) -> DataFrame:
    """The distinct body style values, compared exactly; NULL once."""
    return distinct_values(units, "VEH_BODY_STYL_ID")


DISTINCT_BODY_STYLES_SQL = "SELECT DISTINCT VEH_BODY_STYL_ID FROM units"


def makes_by_count_ordered(units: DataFrame) -> DataFrame:
    """All makes in count order with their one-based position."""
    ranked = global_position(frequency(units, "VEH_MAKE_ID"), "VEH_MAKE_ID")
    return ranked.select("position", "VEH_MAKE_ID", "count")


MAKES_BY_COUNT_ORDERED_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST)::INTEGER AS position,
       VEH_MAKE_ID, count(*) AS count
FROM units GROUP BY VEH_MAKE_ID
"""


def make_positions_by_body_style(units: DataFrame) -> DataFrame:
    """Makes numbered within each body style by unit count; ties get
    distinct positions (make ascending, NULL last)."""
    counted = frequency(units, ["VEH_BODY_STYL_ID", "VEH_MAKE_ID"])
    return with_position(counted, "VEH_MAKE_ID", within="VEH_BODY_STYL_ID")


MAKE_POSITIONS_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(*) AS count,
       row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                          ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST)::INTEGER AS position
FROM units GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID
"""


def most_common_color_per_make(units: DataFrame) -> DataFrame:
    """Each make's most frequent colour (NULL a candidate) and its rows."""
    return most_common_per_group(units, "VEH_MAKE_ID", "VEH_COLOR_ID")


MOST_COMMON_COLOR_PER_MAKE_SQL = """
SELECT VEH_MAKE_ID, VEH_COLOR_ID, count FROM (
  SELECT VEH_MAKE_ID, VEH_COLOR_ID, count(*) AS count,
         row_number() OVER (PARTITION BY VEH_MAKE_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST) AS rn
  FROM units GROUP BY VEH_MAKE_ID, VEH_COLOR_ID)
WHERE rn = 1
"""


def plate_state_integer_reading(units: DataFrame) -> DataFrame:
    """Every distinct plate state value with its lenient integer reading."""
    return units.select("VEH_LIC_STATE_ID").distinct().withColumn(
        "as_int", L.lenient_int("VEH_LIC_STATE_ID")
    )


PLATE_STATE_INTEGER_READING_SQL = """
SELECT VEH_LIC_STATE_ID, """ + LENIENT_STATE_INT_SQL + """ AS as_int FROM (SELECT DISTINCT VEH_LIC_STATE_ID FROM units)
"""


def crash_pair_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash present in both extracts: its units rows, person rows and
    the number of (person, unit) pairs a crash-level join would produce."""
    u = per_crash_counts(units, name="units")
    p = per_crash_counts(persons, name="persons")
    return u.join(p, "CRASH_ID").select(
        "CRASH_ID", "units", "persons", (F.col("units") * F.col("persons")).alias("pairs")
    )


CRASH_PAIR_COUNTS_SQL = """
SELECT CRASH_ID, u.n AS units, p.n AS persons, u.n * p.n AS pairs
FROM (SELECT CRASH_ID, count(*) AS n FROM units WHERE CRASH_ID IS NOT NULL GROUP BY 1) u
JOIN (SELECT CRASH_ID, count(*) AS n FROM primary_person WHERE CRASH_ID IS NOT NULL GROUP BY 1) p
USING (CRASH_ID)
"""


def crash_triple_counts(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per crash present in all three extracts: charges, persons and units
    rows, and the (charge, person, unit) triples a join would produce."""
    c = per_crash_counts(charges, name="charges")
    p = per_crash_counts(persons, name="persons")
    u = per_crash_counts(units, name="units")
    return c.join(p, "CRASH_ID").join(u, "CRASH_ID").select(
        "CRASH_ID", "charges", "persons", "units",
        (F.col("charges") * F.col("persons") * F.col("units")).alias("triples"),
    )


CRASH_TRIPLE_COUNTS_SQL = """
SELECT CRASH_ID, c.n AS charges, p.n AS persons, u.n AS units, c.n * p.n * u.n AS triples
FROM (SELECT CRASH_ID, count(*) AS n FROM charges WHERE CRASH_ID IS NOT NULL GROUP BY 1) c
JOIN (SELECT CRASH_ID, count(*) AS n FROM primary_person WHERE CRASH_ID IS NOT NULL GROUP BY 1) p USING (CRASH_ID)
JOIN (SELECT CRASH_ID, count(*) AS n FROM units WHERE CRASH_ID IS NOT NULL GROUP BY 1) u USING (CRASH_ID)
"""


def speed_charge_counts(charges: DataFrame) -> DataFrame:
    """Charges mentioning 'SPEED' (case-sensitive) by exact charge text:
    rows and distinct non-NULL crashes."""
    return (
        charges.where(L.mentions_speed())
        .groupBy("CHARGE")
        .agg(count_rows().alias("count"), F.count_distinct("CRASH_ID").alias("crashes"))
    )


SPEED_CHARGE_COUNTS_SQL = """
SELECT CHARGE, count(*) AS count, count(DISTINCT CRASH_ID) AS crashes
FROM charges WHERE CHARGE LIKE '%SPEED%' GROUP BY CHARGE
"""


def make_profile(units: DataFrame) -> DataFrame:
    """Per make over current vehicles: vehicles, crashes, casualty vehicles,
    hit-and-run vehicles and deaths."""
    return (
        current_units(units)
        .groupBy("VEH_MAKE_ID")
        .agg(
            count_rows().alias("units"),
            F.count_distinct("CRASH_ID").alias("crashes"),
            F.count(F.when(L.with_casualty(), 1)).alias("casualty_units"),
            F.count(F.when(F.col("VEH_HNR_FL") == "Y", 1)).alias("hit_and_run_units"),
            F.sum(F.coalesce("DEATH_CNT", F.lit(0))).cast("long").alias("deaths"),
        )
    )


MAKE_PROFILE_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS units, count(DISTINCT CRASH_ID) AS crashes,
       count(*) FILTER (WHERE TOT_INJRY_CNT > 0 OR DEATH_CNT > 0) AS casualty_units,
       count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS hit_and_run_units,
       sum(coalesce(DEATH_CNT, 0))::BIGINT AS deaths
FROM {CURRENT_UNITS_SQL} GROUP BY VEH_MAKE_ID
"""


def licence_state_profile(persons: DataFrame) -> DataFrame:
    """Per driver licence state over current persons: persons, killed,
    alcohol-positive and unlicensed counts."""
    return (
        current_persons(persons)
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(
            count_rows().alias("persons"),
            F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", 1)).alias("killed"),
            F.count(F.when(L.alcohol_result() == "POSITIVE", 1)).alias("alcohol_positive"),
            F.count(F.when(F.col("DRVR_LIC_TYPE_ID") == "UNLICENSED", 1)).alias("unlicensed"),
        )
    )


LICENCE_STATE_PROFILE_SQL = f"""
SELECT DRVR_LIC_STATE_ID, count(*) AS persons,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       count(*) FILTER (WHERE upper(trim(PRSN_ALC_RSLT_ID)) = 'POSITIVE') AS alcohol_positive,
       count(*) FILTER (WHERE DRVR_LIC_TYPE_ID = 'UNLICENSED') AS unlicensed
FROM {CURRENT_PERSONS_SQL} GROUP BY DRVR_LIC_STATE_ID
"""


def alcohol_positive_share_by_age_band(persons: DataFrame) -> DataFrame:
    """Per ten-year age band (NULL age its own band): persons, persons with
    a positive or negative alcohol test, positives, and their share."""
    result = L.alcohol_result()
    return (
        current_persons(persons)
        .withColumn("age_band", (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int"))
        .groupBy("age_band")
        .agg(
            count_rows().alias("persons"),
            F.count(F.when(result.isin("POSITIVE", "NEGATIVE"), 1)).alias("tested"),
            F.count(F.when(result == "POSITIVE", 1)).alias("positive"),
        )
        .withColumn(
            "positive_share",
            F.when(F.col("tested") > 0, F.col("positive") / F.col("tested")).cast("double"),
        )
    )


ALCOHOL_POSITIVE_SHARE_BY_AGE_BAND_SQL = f"""
SELECT (10 * floor(PRSN_AGE / 10))::INTEGER AS age_band, count(*) AS persons,
       count(*) FILTER (WHERE upper(trim(PRSN_ALC_RSLT_ID)) IN ('POSITIVE', 'NEGATIVE')) AS tested,
       count(*) FILTER (WHERE upper(trim(PRSN_ALC_RSLT_ID)) = 'POSITIVE') AS positive,
       CASE WHEN tested > 0 THEN positive / tested END AS positive_share
FROM {CURRENT_PERSONS_SQL} GROUP BY 1
"""


def killed_driver_airbag_share_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per body style: killed drivers of its vehicles, those whose airbag
    did not deploy, and that share."""
    drivers = current_persons(persons).where(
        (F.col("PRSN_TYPE_ID") == "DRIVER") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    )
    matched = drivers.join(current_units(units).select(*UNIT_KEY, "VEH_BODY_STYL_ID"), list(UNIT_KEY))
    return (
        matched.groupBy("VEH_BODY_STYL_ID")
        .agg(
            count_rows().alias("killed_drivers"),
            F.count(F.when(F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED", 1)).alias("not_deployed"),
        )
        .withColumn("not_deployed_share", (F.col("not_deployed") / F.col("killed_drivers")).cast("double"))
    )


KILLED_DRIVER_AIRBAG_SHARE_BY_BODY_STYLE_SQL = f"""
SELECT u.VEH_BODY_STYL_ID, count(*) AS killed_drivers,
       count(*) FILTER (WHERE p.PRSN_AIRBAG_ID = 'NOT DEPLOYED') AS not_deployed,
       not_deployed / killed_drivers AS not_deployed_share
FROM {CURRENT_PERSONS_SQL} p JOIN {CURRENT_UNITS_SQL} u USING (CRASH_ID, UNIT_NBR)
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY u.VEH_BODY_STYL_ID
"""


def driver_licence_conditions(endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per vehicle (both key columns non-NULL) found in either licence
    extract: the sorted distinct endorsements and restrictions of its
    driver's licence, empty when none. Labels are kept exactly."""
    empty = F.array().cast("array<string>")

    def labels_of(df: DataFrame, col: str, name: str) -> DataFrame:
        return (
            df.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
            .groupBy(*UNIT_KEY)
            .agg(F.sort_array(F.collect_set(col)).alias(name))
        )

    e = labels_of(endorsements, "DRVR_LIC_ENDORS_ID", "endorsements")
    r = labels_of(restrictions, "DRVR_LIC_RESTRIC_ID", "restrictions")
    return e.join(r, list(UNIT_KEY), "full_outer").select(
        *UNIT_KEY,
        F.coalesce("endorsements", empty).alias("endorsements"),
        F.coalesce("restrictions", empty).alias("restrictions"),
    )


DRIVER_LICENCE_CONDITIONS_SQL = """
WITH e AS (SELECT CRASH_ID, UNIT_NBR, list_sort(list_distinct(list(DRVR_LIC_ENDORS_ID))) AS endorsements
           FROM endorsements WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL GROUP BY 1, 2),
r AS (SELECT CRASH_ID, UNIT_NBR, list_sort(list_distinct(list(DRVR_LIC_RESTRIC_ID))) AS restrictions
      FROM restrictions WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL GROUP BY 1, 2)
SELECT CRASH_ID, UNIT_NBR, coalesce(endorsements, []::VARCHAR[]) AS endorsements,
       coalesce(restrictions, []::VARCHAR[]) AS restrictions
FROM e FULL OUTER JOIN r USING (CRASH_ID, UNIT_NBR)
"""


def restrictions_by_licence_class(persons: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per (licence class, restriction): vehicles whose first person holds
    that class and whose driver's licence carries that restriction."""
    drivers = current_persons(persons).where(F.col("PRSN_NBR") == 1).select(*UNIT_KEY, "DRVR_LIC_CLS_ID")
    matched = restrictions.select(*UNIT_KEY, "DRVR_LIC_RESTRIC_ID").distinct().join(drivers, list(UNIT_KEY))
    # A vehicle has one current first person and each distinct restriction
    # once, so every (class, restriction) row here is a distinct vehicle.
    return matched.groupBy("DRVR_LIC_CLS_ID", "DRVR_LIC_RESTRIC_ID").agg(count_rows().alias("units"))


RESTRICTIONS_BY_LICENCE_CLASS_SQL = f"""
SELECT p.DRVR_LIC_CLS_ID, r.DRVR_LIC_RESTRIC_ID, count(DISTINCT (r.CRASH_ID, r.UNIT_NBR)) AS units
FROM (SELECT DISTINCT * FROM restrictions) r
JOIN {CURRENT_PERSONS_SQL} p ON p.CRASH_ID = r.CRASH_ID AND p.UNIT_NBR = r.UNIT_NBR
WHERE p.PRSN_NBR = 1
GROUP BY 1, 2
"""


def contributing_factor_profile(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per contributing factor, over current versions: vehicles that have it,
    their crashes and deaths, and the crashes in which anyone's alcohol test
    was positive."""
    recorded = F.array_distinct(F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"))
    # One row per factor and crash before the join, however many vehicles a crash holds.
    per_crash = (
        current_units(units).select("CRASH_ID", F.coalesce("DEATH_CNT", F.lit(0)).alias("deaths"), F.explode(recorded).alias("factor"))
        .where(F.col("factor") != "NA")
        .groupBy("factor", "CRASH_ID").agg(count_rows().alias("units"), F.sum("deaths").alias("deaths"))
    )
    positive = current_persons(persons).where(F.col("PRSN_ALC_RSLT_ID") == "Positive").select("CRASH_ID").distinct().withColumn("positive", F.lit(1))
    return per_crash.join(positive, "CRASH_ID", "left").groupBy("factor").agg(
        F.sum("units").alias("units"), count_rows().alias("crashes"), F.sum("deaths").alias("deaths"), F.count("positive").alias("alcohol_positive_crashes"))


CONTRIBUTING_FACTOR_PROFILE_SQL = f"""
WITH f AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, coalesce(DEATH_CNT, 0) AS deaths,
                  unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS factor FROM {CURRENT_UNITS_SQL})
SELECT factor, count(*) AS units, count(DISTINCT CRASH_ID) AS crashes, sum(deaths)::BIGINT AS deaths,
       count(DISTINCT CRASH_ID) FILTER (WHERE CRASH_ID IN (
         SELECT CRASH_ID FROM {CURRENT_PERSONS_SQL} WHERE PRSN_ALC_RSLT_ID = 'Positive')) AS alcohol_positive_crashes
FROM f WHERE factor <> 'NA' GROUP BY 1
"""
