"""Runnable jobs: one function per question or maintenance task, taking a
Spark session and the folder that holds the extracts (one Parquet file or
folder per extract, named after it) or an :class:`Extracts` that says where
and in which format they lie.

Each job reads only the extracts it needs, and returns a lazy DataFrame
unless it has to write: writing jobs put their tables under the session's
shared folder (see :func:`crashlens.sources.storage.job_dir`) and return a
DataFrame over what they wrote.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.charges import charge_category
from crashlens.operators import graph, risk_model, sketches
from crashlens.operators.counting import count_rows
from crashlens.operators.crash_joins import per_crash_counts
from crashlens.operators.versions import PERSON_KEY, UNIT_KEY, current_units
from crashlens.plans import (
    belt_effect,
    crash_facts,
    exploration,
    history,
    label_rules,
    maintenance,
    quality,
    report,
    report_document,
    vehicle_level,
)
from crashlens.sources.extracts import EXTRACT_NAMES, Extracts, extract_path, load_crash_tables, load_summary
from crashlens.sources.storage import job_dir, shared_root, write_result, write_table


def _tables(spark: SparkSession, source_dir: str | Extracts, *names: str) -> dict[str, DataFrame]:
    source = source_dir if isinstance(source_dir, Extracts) else Extracts(source_dir)
    return load_crash_tables(spark, source.folder, source.fmt, tables=names or EXTRACT_NAMES, paths=dict(source.paths),
                             register=False, multi_line=source.multi_line)


def _u(spark, d):
    return _tables(spark, d, "units")["units"]


def _p(spark, d):
    return _tables(spark, d, "primary_person")["primary_person"]


def _up(spark, d):
    t = _tables(spark, d, "units", "primary_person")
    return t["units"], t["primary_person"]


# --- the report analyses (raw rows, report rules) ---------------------------

def male_deaths_over_two_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes with a 'MALE' person row whose own death counter exceeds two (report analysis 1)."""
    return report.male_deaths_over_two_crashes(_p(spark, source_dir))


def motorcycle_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes with a vehicle whose body style contains 'MOTORCYCLE' (report analysis 2)."""
    return report.motorcycle_crashes(_u(spark, source_dir))


def top_makes_killed_driver_no_airbag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five makes by (vehicle, killed driver without airbag) pairs per crash (report analysis 3)."""
    return report.top_makes_killed_driver_no_airbag(*_up(spark, source_dir))


def hit_and_run_licensed_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes with a hit-and-run vehicle and a person of known licence type (report analysis 4)."""
    return report.hit_and_run_licensed_crashes(*_up(spark, source_dir))


def top_licence_state_non_female(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver licence state with most non-female person rows (report analysis 5)."""
    return report.top_licence_state_non_female(_p(spark, source_dir))


def makes_ranked_3_to_5_by_casualty_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Makes ranked third to fifth by vehicles with any casualty (report analysis 6)."""
    return report.makes_ranked_3_to_5_by_casualty_units(_u(spark, source_dir))


def top_ethnicity_per_body_style(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per body style, the ethnicity with most (person, vehicle) pairs per crash (report analysis 7)."""
    return report.top_ethnicity_per_body_style(*_up(spark, source_dir))


def body_style_ethnicity_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All (person, vehicle) pair counts per body style and ethnicity, before picking winners."""
    return report.body_style_ethnicity_pair_counts(*_up(spark, source_dir))


def top_zips_alcohol_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five postal codes by (alcohol-positive person, vehicle) pairs per crash (report analysis 8)."""
    return report.top_zips_alcohol_positive(*_up(spark, source_dir))


def severe_damage_no_property_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes with a heavily damaged vehicle and a 'no property damaged' entry (report analysis 9)."""
    t = _tables(spark, source_dir, "units", "damages")
    return report.severe_damage_no_property_crashes(t["units"], t["damages"])


def top_makes_speeding_licensed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five makes by (speeding charge, licensed person, vehicle) triples per crash among frequent colours and plate states (report analysis 10)."""
    t = _tables(spark, source_dir, "units", "primary_person", "charges")
    return report.top_makes_speeding_licensed(t["units"], t["primary_person"], t["charges"])


def top_vehicle_colors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent vehicle colours ('NA' and NULL left out)."""
    return report.top_vehicle_colors(_u(spark, source_dir))


def top_plate_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty-five most frequent non-numeric plate state values."""
    return report.top_plate_states(_u(spark, source_dir))


def units_in_top_colors_and_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles, and their crashes, whose colour and plate state are both on the frequent lists."""
    return report.count_units_in_top_colors_and_states(_u(spark, source_dir))


# --- the questions as titled (current versions, vehicle-level matching) ----

def crashes_with_over_two_male_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes in which more than two males died, summing over the crash's persons."""
    return vehicle_level.crashes_with_over_two_male_deaths(_p(spark, source_dir))


def motorcycle_unit_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-wheeled vehicles (current versions), each counted once."""
    return vehicle_level.motorcycle_unit_count(_u(spark, source_dir))


def makes_of_killed_drivers_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five makes of vehicles whose own driver died with the airbag not deployed."""
    return vehicle_level.makes_of_killed_drivers_by_vehicle(*_up(spark, source_dir))


def hit_and_run_vehicles_licensed_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hit-and-run vehicles whose own driver held a valid licence."""
    return vehicle_level.hit_and_run_vehicles_licensed_driver(*_up(spark, source_dir))


def plate_state_of_crashes_without_female(spark: SparkSession, source_dir: str) -> DataFrame:
    """The plate state with most crashes in which no female was involved."""
    return vehicle_level.plate_state_of_crashes_without_female(*_up(spark, source_dir))


def makes_ranked_3_to_5_by_casualties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Makes ranked third to fifth by injured plus killed persons of their vehicles."""
    return vehicle_level.makes_ranked_3_to_5_by_casualties(_u(spark, source_dir))


def top_ethnicity_per_body_style_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per body style, the most common ethnicity among its vehicles' own persons."""
    return vehicle_level.top_ethnicity_per_body_style_by_vehicle(*_up(spark, source_dir))


def zips_by_alcohol_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five postal codes by crashes with an alcohol-positive person."""
    return vehicle_level.zips_by_alcohol_crashes(_p(spark, source_dir))


def insured_severe_damage_no_property_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes with an insured, heavily damaged vehicle and no property damage reported."""
    t = _tables(spark, source_dir, "units", "damages")
    return vehicle_level.insured_severe_damage_no_property_crashes(t["units"], t["damages"])


def speeding_makes_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five makes of vehicles whose licensed driver was charged with speeding, among frequent colours and offence states."""
    t = _tables(spark, source_dir, "units", "primary_person", "charges")
    return vehicle_level.speeding_makes_by_vehicle(t["units"], t["primary_person"], t["charges"])


# --- exploration and profiles ----------------------------------------------

def make_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per vehicle make over the raw extract."""
    return exploration.make_frequency(_u(spark, source_dir))


def distinct_body_styles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct body style values."""
    return exploration.distinct_body_styles(_u(spark, source_dir))


def makes_by_count_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """All makes in row-count order with their position."""
    return exploration.makes_by_count_ordered(_u(spark, source_dir))


def make_positions_by_body_style(spark: SparkSession, source_dir: str) -> DataFrame:
    """Makes numbered within each body style by vehicle count."""
    return exploration.make_positions_by_body_style(_u(spark, source_dir))


def most_common_color_per_make(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each make's most frequent colour and its rows."""
    return exploration.most_common_color_per_make(_u(spark, source_dir))


def plate_state_integer_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct plate state value with its lenient integer reading."""
    return exploration.plate_state_integer_reading(_u(spark, source_dir))


def crash_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crash: vehicle rows, person rows and the pairs a crash-level join makes."""
    return exploration.crash_pair_counts(*_up(spark, source_dir))


def crash_triple_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crash: charge, person and vehicle rows and the triples a crash-level join makes."""
    t = _tables(spark, source_dir, "units", "primary_person", "charges")
    return exploration.crash_triple_counts(t["units"], t["primary_person"], t["charges"])


def speed_charge_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges mentioning 'SPEED' by exact text: rows and crashes."""
    return exploration.speed_charge_counts(_tables(spark, source_dir, "charges")["charges"])


def make_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per make: vehicles, crashes, casualty and hit-and-run vehicles, deaths."""
    return exploration.make_profile(_u(spark, source_dir))


def licence_state_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver licence state: persons, killed, alcohol-positive and unlicensed."""
    return exploration.licence_state_profile(_p(spark, source_dir))


def alcohol_positive_share_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ten-year age band: persons, alcohol-tested, positive and positive share."""
    return exploration.alcohol_positive_share_by_age_band(_p(spark, source_dir))


def killed_driver_airbag_share_by_body_style(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per body style: killed drivers and the share whose airbag did not deploy."""
    return exploration.killed_driver_airbag_share_by_body_style(*_up(spark, source_dir))


def driver_licence_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle: its driver's licence endorsements and restrictions side by side."""
    t = _tables(spark, source_dir, "endorsements", "restrictions")
    return exploration.driver_licence_conditions(t["endorsements"], t["restrictions"])


def restrictions_by_licence_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles per (licence class, licence restriction)."""
    t = _tables(spark, source_dir, "primary_person", "restrictions")
    return exploration.restrictions_by_licence_class(t["primary_person"], t["restrictions"])


def charge_text_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct charge text with its offence category and row count."""
    charges = _tables(spark, source_dir, "charges")["charges"]
    return (
        charges.groupBy("CHARGE")
        .agg(count_rows().alias("count"))
        .withColumn("category", charge_category("CHARGE"))
        .select("CHARGE", "category", "count")
    )


# --- crash facts and time series --------------------------------------------

def person_with_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current person with their own vehicle's make, body style, plate state and crash time."""
    units, persons = _up(spark, source_dir)
    return crash_facts.person_with_vehicle(persons, units)


def daily_crash_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC crash date: crashes, vehicles and deaths."""
    return crash_facts.daily_crash_counts(_u(spark, source_dir))


def monthly_top_makes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three most frequent makes of each crash month."""
    return crash_facts.monthly_top_makes(_u(spark, source_dir))


def repeat_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles (by VIN) found in two or more crashes."""
    return crash_facts.repeat_vehicles(_u(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract: rows that arrived more than thirty days after their crash."""
    t = _tables(spark, source_dir, "units", "primary_person", "charges")
    return crash_facts.late_arrival_report(t["units"], t["primary_person"], t["charges"])


def crash_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the crash fact table, write it, and return the written table."""
    t = _tables(spark, source_dir, "units", "primary_person", "charges", "damages")
    summary = crash_facts.crash_summary(t["units"], t["primary_person"], t["charges"], t["damages"])
    return maintenance.write_crash_summary(summary, job_dir(spark, "crash_summary", source_dir))


# --- data quality -------------------------------------------------------------

def load_crash_tables_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all six extracts by name, register them as views, and report
    rows and columns of each."""
    return load_summary(load_crash_tables(spark, source_dir, register=True))


def crash_ids_per_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct crash ids of every extract, NULL counting once."""
    return quality.crash_ids_per_table(_tables(spark, source_dir))


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract column: rows, NULLs, missing-value labels and distinct values."""
    return quality.column_quality_profile(_tables(spark, source_dir))


def label_variant_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label values differing only in case or surrounding spaces, grouped."""
    return quality.label_variant_groups(_tables(spark, source_dir, "units", "primary_person"))


def correction_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of the vehicle and person extracts: how many late
    corrections changed it."""
    return quality.correction_changes(_tables(spark, source_dir, "units", "primary_person"))


def quarantine_unkeyed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each extract into unkeyed rows, with their reason, and the
    rest; write both and report bad rows per (table, reason)."""
    tables = _tables(spark, source_dir)
    folder = job_dir(spark, "quarantine", source_dir)
    maintenance.quarantine_unkeyed(tables, folder)
    return maintenance.quarantine_report(spark, folder, list(tables))


def clean_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean copies and quarantine of all six extracts; report what was dropped and why."""
    return maintenance.clean_extracts(spark, _tables(spark, source_dir), job_dir(spark, "clean", source_dir))


# --- current versions and publishing ----------------------------------------

def latest_unit_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the current version of every vehicle record."""
    path = job_dir(spark, "latest_unit_versions", source_dir)
    return maintenance.write_current_versions(_u(spark, source_dir), UNIT_KEY, path)


def latest_person_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the current version of every person record."""
    path = job_dir(spark, "latest_person_versions", source_dir)
    return maintenance.write_current_versions(_p(spark, source_dir), PERSON_KEY, path)


def publish_units_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish current vehicle versions partitioned by crash month; rewrite only changed months."""
    path = job_dir(spark, "units_by_month", source_dir)
    return maintenance.publish_units_by_month(spark, _u(spark, source_dir), path)


def export_analysis_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ten report answers, each as its own JSON dataset."""
    tables = _tables(spark, source_dir, "units", "primary_person", "charges", "damages")
    answers = {n: (name, fn(tables)) for n, (name, fn) in report.ANALYSES.items()}
    return maintenance.export_answers(spark, answers, job_dir(spark, "analysis_results", source_dir))


def analysis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ten answers as one nested JSON document and return it as
    read back (one row, a column per analysis)."""
    shared_root(spark)  # the report row is checkpointed before it is written
    tables = _tables(spark, source_dir, "units", "primary_person", "charges", "damages")
    path = job_dir(spark, "analysis_report", source_dir)
    text = isinstance(source_dir, Extracts) and source_dir.fmt == "csv"
    with report_document.parsed_once(tables) if text else nullcontext(tables) as extracts:
        written = report_document.write_report(report_document.build_report(extracts), path)
    return spark.read.schema(written.schema).json(path)


def report_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the report document and list its answers, one row per record."""
    return report_document.list_answers(analysis_report(spark, source_dir))


def unit_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every vehicle version with the period in which it was current."""
    path = job_dir(spark, "unit_version_history", source_dir)
    write_table(history.unit_version_history(_u(spark, source_dir)), path)
    return spark.read.parquet(path).select(*history.HISTORY_COLUMNS)


def death_toll_by_reporting_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per crash month as known at the end of each month of reports."""
    return history.death_toll_by_reporting_month(_u(spark, source_dir))


def death_toll_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final deaths per crash month as forecast at the end of each month of reports."""
    shared_root(spark)
    return history.death_toll_forecast(_u(spark, source_dir))


def correction_delay_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of vehicle records not yet corrected, by days since they first arrived."""
    shared_root(spark)
    return history.correction_delay_curve(_u(spark, source_dir))


def casualty_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casualties by month, make and plate state, with every subtotal."""
    return history.casualty_subtotals(_u(spark, source_dir))


def crash_label_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circumstances that occur together far more often than by chance."""
    shared_root(spark)
    tables = _tables(spark, source_dir, "units", "primary_person", "charges")
    folder = source_dir.folder if isinstance(source_dir, Extracts) else source_dir
    scenes = spark.read.parquet(extract_path(folder, "scene_reports"))
    return label_rules.label_rules(label_rules.labelled_persons(tables["primary_person"], tables["units"], tables["charges"], scenes).checkpoint())


def belt_effect_on_death(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of an unbelted and a belted person in like circumstances, and
    whether each died. Writes both death shares with their difference, and the
    balance before and after pairing, as JSON."""
    shared_root(spark)
    units, persons = _up(spark, source_dir)
    folder = source_dir.folder if isinstance(source_dir, Extracts) else source_dir
    people = belt_effect.belted_and_unbelted(persons, units, spark.read.parquet(extract_path(folder, "scene_reports"))).checkpoint()
    pairs = belt_effect.matched_pairs(people)
    out = job_dir(spark, "belt_effect", source_dir)
    write_result(belt_effect.death_shares(pairs), out, "death_shares")
    write_result(belt_effect.balance(people, pairs), out, "balance")
    return pairs.select(
        *(F.col(f"unbelted.{k}").alias(k) for k in PERSON_KEY), *(F.col(f"belted.{k}").alias(f"belted_{k.lower()}") for k in PERSON_KEY),
        F.col("unbelted.killed").alias("unbelted_killed"), F.col("belted.killed").alias("belted_killed"))


def unmatched_extract_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rows whose crash, vehicle or person is missing from the
    extract they refer to, and count them per link."""
    tables = _tables(spark, source_dir)
    folder = job_dir(spark, "unmatched_rows", source_dir)
    counts = None
    for child, parent, keys in quality.LINKS:
        path = f"{folder}/{child}-without-{parent}"
        write_table(quality.unmatched_rows(tables[child], tables[parent], keys), path)
        seen = tables[child].select(F.lit(1).alias("rows"), F.lit(0).alias("unmatched"))
        lost = spark.read.parquet(path).select(F.lit(0).alias("rows"), F.lit(1).alias("unmatched"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        link = seen.union(lost).agg(total("rows").alias("rows"), total("unmatched").alias("unmatched_rows")).select(
            F.lit(child).alias("table_name"), F.lit(parent).alias("parent_table"), "rows", "unmatched_rows")
        counts = link if counts is None else counts.unionByName(link)
    return counts


def counters_by_injury_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per injury severity: whether the injury and death counters agree with it."""
    return quality.counters_by_injury_severity(_p(spark, source_dir))


def contributing_factor_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles, crashes, deaths and alcohol-positive crashes per contributing factor."""
    return exploration.contributing_factor_profile(*_up(spark, source_dir))


# --- sketches, samples, graphs and models -----------------------------------

def approx_distinct_crashes_per_make(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct crashes per make (HyperLogLog)."""
    return sketches.approx_distinct_per_group(_u(spark, source_dir), "VEH_MAKE_ID", "CRASH_ID",
                                              name="approx_crashes")


def approx_frequent_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes holding at least 1% of person rows, with estimated counts."""
    return sketches.frequent_values(_p(spark, source_dir), "DRVR_ZIP", support=0.01)


def approx_units_per_crash_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of vehicles per crash; the maximum is exact."""
    sizes = per_crash_counts(current_units(_u(spark, source_dir)), name="n")
    q = sketches.approx_quantiles(sizes, "n", [0.5, 0.9, 0.99, 0.999, 1.0])
    return q.select("q", F.col("value").cast("long").alias("units_at_q"))


def sample_units_by_plate_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of vehicle rows, the same rate in every plate state."""
    columns = ("CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID", "VEH_MAKE_ID", "LOAD_TS")
    units = _u(spark, source_dir).select(*columns, "_metadata.file_name", "_metadata.row_index")
    return sketches.stratified_sample(units, "VEH_LIC_STATE_ID", 0.01, (F.col("file_name"), F.col("row_index"))).select(*columns)


def vehicle_crash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes linked by vehicles (VIN) seen in several of them, grouped into
    connected components."""
    shared_root(spark)  # rounds are checkpointed to the shared folder
    units = current_units(_u(spark, source_dir))
    links = units.where(F.col("VIN").isNotNull() & (F.col("VIN") != "UNKNOWN")).select("CRASH_ID", "VIN")
    labels = graph.components(links, "CRASH_ID", "VIN")
    sizes = labels.groupBy("component").agg(count_rows().alias("component_size"))
    return (
        labels.join(sizes, "component")
        .where(F.col("component_size") >= 2)
        .select("CRASH_ID", F.col("component").alias("component_id"), "component_size")
    )


# The same components stated as reachability over crash pairs sharing a VIN
# (fine for checking small tables; the job itself never builds pairs).
VEHICLE_CRASH_COMPONENTS_SQL = f"""
WITH RECURSIVE
links AS (SELECT DISTINCT CRASH_ID, VIN FROM {vehicle_level.CURRENT_UNITS_SQL}
          WHERE VIN IS NOT NULL AND VIN <> 'UNKNOWN'),
pairs AS (SELECT DISTINCT a.CRASH_ID AS src, b.CRASH_ID AS dst FROM links a JOIN links b USING (VIN)),
reach(src, dst) AS (SELECT src, dst FROM pairs
                    UNION SELECT reach.src, pairs.dst FROM reach JOIN pairs ON reach.dst = pairs.src)
SELECT src AS CRASH_ID, min(dst) AS component_id, count(DISTINCT dst) AS component_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
"""


def fatality_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a fatality-risk model on person and vehicle attributes and score every current person."""
    shared_root(spark)  # the feature table is checkpointed to the shared folder
    units, persons = _up(spark, source_dir)
    return risk_model.fatality_risk(persons, units)


def fatality_risk_model_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out quality of the fatality-risk model: rows, killed shares and area under the ROC curve."""
    shared_root(spark)
    units, persons = _up(spark, source_dir)
    return risk_model.quality(persons, units)
