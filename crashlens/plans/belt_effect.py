"""What seat belts prevent: unbelted persons compared with belted persons in
like circumstances.

Plain death rates mislead, since unbelted persons also drive faster and in
other vehicles. Each unbelted person is therefore paired with a belted one
who is alike in speed, age, gender, body style and model year: first within
narrow bands of all five, then, for those left over, within wider ones.
Injuries and ejection, which come after the belt, play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.versions import PERSON_KEY, UNIT_KEY, current_persons, current_units

NUMBERS = ("IMPACT_SPEED_MPH", "PRSN_AGE", "VEH_MOD_YEAR")
LABELS = ("PRSN_GNDR_ID", "VEH_BODY_STYL_ID")
#: Widths of the bands of each number (0: any value) and the labels that must
#: agree, from the first attempt to the last.
BANDS = (
    ((5, 5, 3), LABELS), ((10, 10, 6), LABELS), ((10, 20, 0), LABELS), ((20, 0, 0), LABELS), ((20, 0, 0), LABELS[:1]), ((0, 0, 0), ()))
#: Persons dealt into one part, within which pairs are sought.
PART_ROWS = 2_000_000


def belted_and_unbelted(persons: DataFrame, units: DataFrame, scene_reports: DataFrame) -> DataFrame:
    """Current persons with a scene report that says whether they wore a belt
    (``belted``), their own vehicle's attributes, and whether they died."""
    reports = scene_reports.select(*PERSON_KEY, "PRSN_REST_ID", "IMPACT_SPEED_MPH").where(
        F.col("PRSN_REST_ID").isin("NONE", "SHOULDER & LAP BELT")).dropDuplicates(list(PERSON_KEY))
    people = current_persons(persons).select(
        *PERSON_KEY, "PRSN_AGE", "PRSN_GNDR_ID", F.coalesce(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.lit(False)).alias("killed"))
    vehicles = current_units(units).select(*UNIT_KEY, "VEH_BODY_STYL_ID", "VEH_MOD_YEAR")
    return reports.join(people, list(PERSON_KEY)).join(vehicles, list(UNIT_KEY)).select(
        *PERSON_KEY, *NUMBERS, *LABELS, "killed", (F.col("PRSN_REST_ID") != "NONE").alias("belted"))


def matched_pairs(people: DataFrame) -> DataFrame:
    """Pairs of an unbelted and a belted person (structs ``unbelted`` and
    ``belted`` of all columns); nobody is in two.

    Each attempt numbers both sides of a group in an order that chance
    decides and pairs equal numbers. Who stays alone goes on to the next one.
    People are dealt into parts by their key, so no group grows with the data.
    """
    parts = 1 + people.count() // PART_ROWS
    left = people.select(F.struct("*").alias("p")).withColumn("chance", F.xxhash64(*(f"p.{k}" for k in PERSON_KEY)))
    pairs = None
    for widths, labels in BANDS:
        group = [F.pmod("chance", F.lit(parts)), *(F.floor(F.col(f"p.{c}") / w) for c, w in zip(NUMBERS, widths) if w), *(F.col(f"p.{c}") for c in labels)]
        numbered = left.withColumn("group", F.struct(*group)).withColumn(
            "n", F.row_number().over(Window.partitionBy("group", "p.belted").orderBy("chance", *(f"p.{k}" for k in PERSON_KEY))))
        side = lambda belted: F.max(F.when(F.col("p.belted") == belted, F.struct("p", "chance")))
        met = numbered.groupBy("group", "n").agg(side(False).alias("unbelted"), side(True).alias("belted")).drop("group", "n").checkpoint()
        found = met.where("unbelted IS NOT NULL AND belted IS NOT NULL").select(F.col("unbelted.p").alias("unbelted"), F.col("belted.p").alias("belted"))
        pairs = found if pairs is None else pairs.union(found)
        left = met.where("unbelted IS NULL OR belted IS NULL").select(F.coalesce("unbelted", "belted").alias("x")).select("x.*")
    return pairs


def death_shares(pairs: DataFrame) -> DataFrame:
    """One row: pairs, the share killed on each side, and their difference with its 95% interval."""
    died = lambda side: F.col(f"{side}.killed").cast("int")
    difference = died("unbelted") - died("belted")
    margin = 1.96 * F.coalesce(F.stddev(difference), F.lit(0.0)) / F.sqrt(F.count(F.lit(1)))
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(died("unbelted")).alias("unbelted_killed"), F.avg(died("belted")).alias("belted_killed"),
        F.avg(difference).alias("difference"), (F.avg(difference) - margin).alias("at_least"), (F.avg(difference) + margin).alias("at_most"))


def balance(people: DataFrame, pairs: DataFrame) -> DataFrame:
    """How far both sides are apart before and after pairing: per number, the
    difference of their means in standard deviations; per label column, the
    largest difference in the share of a value."""
    paired = pairs.select(F.explode(F.array("unbelted", "belted")).alias("p")).select("p.*")
    out = None
    for stage, rows in (("before", people), ("after", paired)):
        mean = lambda c, belted: F.avg(F.when(F.col("belted") == belted, F.col(c)))
        numbers = rows.agg(*((mean(c, False) - mean(c, True)).alias(c) for c in NUMBERS), *(F.stddev(c).alias(f"{c}_sd") for c in NUMBERS))
        apart = [numbers.select(F.lit(stage).alias("stage"), F.lit(c).alias("attribute"), F.abs(F.col(c) / F.col(f"{c}_sd")).alias("apart")) for c in NUMBERS]
        totals = rows.agg(F.count_if(~F.col("belted")).alias("u"), F.count_if("belted").alias("b"))
        for c in LABELS:
            counts = rows.groupBy(c).agg(F.count_if(~F.col("belted")).alias("nu"), F.count_if("belted").alias("nb")).join(F.broadcast(totals))
            apart.append(counts.agg(F.max(F.abs(F.col("nu") / F.col("u") - F.col("nb") / F.col("b"))).alias("apart")).select(
                F.lit(stage).alias("stage"), F.lit(c).alias("attribute"), "apart"))
        for a in apart:
            out = a if out is None else out.union(a)
    return out
