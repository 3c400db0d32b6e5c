"""Streaming jobs runnable as (spark, folder of extract files).

Each job streams the extracts of ``source_dir``, keeps its checkpoint and
output under the session's shared folder (stable per source folder, so a
second run resumes instead of starting over) and returns a DataFrame over
the output it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.versions import PERSON_KEY, UNIT_KEY
from crashlens.plans.vehicle_level import CURRENT_UNITS_SQL
from crashlens.sources.storage import job_dir
from crashlens.sources.version_store import read_versions
from crashlens.streaming import pipelines as P


def _dirs(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    root = job_dir(spark, job, source_dir)
    return f"{root}/table", f"{root}/checkpoint"


INGEST_COLUMNS = ("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "DEATH_CNT", "CRASH_TS", "LOAD_TS")


def stream_ingest_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append arriving vehicle rows to a table, exactly once."""
    target, cp = _dirs(spark, "stream_ingest_units", source_dir)
    stream = P.read_stream(spark, source_dir, "units")
    P.ingest(stream, target, cp)
    return P.read_target(spark, target, stream.schema).select(*INGEST_COLUMNS)


STREAM_INGEST_UNITS_SQL = f"SELECT {', '.join(INGEST_COLUMNS)} FROM units"

VERSION_COLUMNS = ("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "DEATH_CNT", "VEH_DMAG_SCL_1_ID", "LOAD_TS")


def stream_latest_unit_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the current-version vehicle table up to date from the stream."""
    target, cp = _dirs(spark, "stream_latest_unit_versions", source_dir)
    stream = P.read_stream(spark, source_dir, "units")
    P.keep_current_versions(stream, target, cp, UNIT_KEY)
    current = read_versions(spark, target, UNIT_KEY)
    return (spark.createDataFrame([], stream.schema) if current is None else current).select(*VERSION_COLUMNS)


STREAM_LATEST_UNIT_VERSIONS_SQL = f"SELECT {', '.join(VERSION_COLUMNS)} FROM {CURRENT_UNITS_SQL}"

DEDUPE_COLUMNS = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID", "PRSN_ALC_RSLT_ID", "LOAD_TS")


def stream_dedupe_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward each distinct person row once; corrections are distinct rows."""
    target, cp = _dirs(spark, "stream_dedupe_persons", source_dir)
    stream = P.read_stream(spark, source_dir, "primary_person")
    P.drop_repeats(stream, target, cp)
    return P.read_target(spark, target, stream.schema).select(*DEDUPE_COLUMNS)


STREAM_DEDUPE_PERSONS_SQL = f"SELECT {', '.join(DEDUPE_COLUMNS)} FROM (SELECT DISTINCT * FROM primary_person)"


def stream_make_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running rows per make, state kept in the checkpoint."""
    target, cp = _dirs(spark, "stream_make_counts", source_dir)
    counts = P.count_per_make(P.read_stream(spark, source_dir, "units"))
    P.running_counts(counts, target, cp)
    return P.read_target(spark, target, counts.schema)


def stream_fatality_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per killed person, at their first killed row's arrival."""
    target, cp = _dirs(spark, "stream_fatality_alerts", source_dir)
    P.first_alerts(P.read_stream(spark, source_dir, "primary_person"),
                   F.col("PRSN_INJRY_SEV_ID") == "KILLED", PERSON_KEY, target, cp)
    return P.read_alerts(spark, target, PERSON_KEY).select(*PERSON_KEY, "alert_load_ts")


STREAM_FATALITY_ALERTS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, min(LOAD_TS) AS alert_load_ts FROM primary_person
WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL
GROUP BY 1, 2, 3
"""


def stream_hit_and_run_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per vehicle reported as hit-and-run."""
    target, cp = _dirs(spark, "stream_hit_and_run_alerts", source_dir)
    P.first_alerts(P.read_stream(spark, source_dir, "units"), F.col("VEH_HNR_FL") == "Y", UNIT_KEY,
                   target, cp, name="first_load_ts")
    return P.read_alerts(spark, target, UNIT_KEY, "first_load_ts").select(*UNIT_KEY, "first_load_ts")


STREAM_HIT_AND_RUN_ALERTS_SQL = """
SELECT CRASH_ID, UNIT_NBR, min(LOAD_TS) AS first_load_ts FROM units
WHERE VEH_HNR_FL = 'Y' AND CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
GROUP BY 1, 2
"""


def stream_hourly_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per extract and arrival hour, for load monitoring."""
    target, cp = _dirs(spark, "stream_hourly_arrivals", source_dir)
    streams = {t: P.read_stream(spark, source_dir, t) for t in ("units", "primary_person")}
    counts = P.hourly_arrivals(streams)
    P.running_counts(counts, target, cp)
    return P.read_target(spark, target, counts.schema)


STREAM_HOURLY_ARRIVALS_SQL = """
SELECT 'units' AS table_name, date_trunc('hour', LOAD_TS) AS arrival_hour, count(*) AS rows FROM units GROUP BY 1, 2
UNION ALL
SELECT 'primary_person', date_trunc('hour', LOAD_TS), count(*) FROM primary_person GROUP BY 1, 2
"""


def stream_daily_crash_counts_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per crash day, days closed 30 days behind the newest crash time
    seen; rows for closed days are dropped."""
    target, cp = _dirs(spark, "stream_daily_crash_counts", source_dir)
    counts = P.daily_counts_watermarked(P.read_stream(spark, source_dir, "units"))
    P.ingest(counts, target, cp)
    return P.read_target(spark, target, counts.schema)


def stream_charges_with_units(spark: SparkSession, source_dir: str, lateness: str = "1200 days") -> DataFrame:
    """Charges joined to their vehicle's rows arriving within 30 days of
    them (charges typically follow their vehicle's report by one to three
    weeks; later vehicle rows are corrections). Rows delivered more than
    ``lateness`` after newer ones are lost."""
    target, cp = _dirs(spark, "stream_charges_with_units", source_dir)
    joined = P.charges_with_units(P.read_stream(spark, source_dir, "charges"),
                                  P.read_stream(spark, source_dir, "units"), lateness=lateness)
    P.ingest(joined, target, cp)
    return P.read_target(spark, target, joined.schema)
