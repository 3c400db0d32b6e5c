"""Table maintenance jobs: current-version tables, clean copies,
quarantine of unkeyed rows, the crash fact table, monthly publishing and
the export of the report answers.

Every writer takes its output location as an argument. Jobs are safe to
rerun: outputs are replaced, never appended twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import count_rows
from crashlens.operators.versions import (
    UNIT_KEY,
    current_units,
    keyed,
    latest_versions,
)
from crashlens.plans.quality import unkeyed_reason
from crashlens.sources.extracts import EXTRACT_KEYS
from crashlens.sources.storage import shared_root, write_json, write_table

def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if is_missing_table(exc):
            return None
        raise


def is_missing_table(exc: AnalysisException) -> bool:
    """The error says there is no table yet: no folder, or no data files."""
    condition = exc.getCondition() or ""
    return condition.startswith(("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")) or \
        "PATH_NOT_FOUND" in str(exc) or "Unable to infer schema" in str(exc)


def write_current_versions(df: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Write the current versions of ``df`` to ``path`` (replacing it) and
    return the written table. Rerunning on the same input rewrites the same
    rows."""
    write_table(latest_versions(df, keys), path)
    return df.sparkSession.read.parquet(path)


# --- clean copies and quarantine ------------------------------------------

def quarantine_unkeyed(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Split each extract: rows that cannot be joined or versioned go, with
    their reason, to ``out_dir/quarantine/<table>``, all others unchanged to
    ``out_dir/passed/<table>``."""
    for name, df in tables.items():
        reason = unkeyed_reason(df)
        write_table(df.withColumn("reason", reason).where(F.col("reason").isNotNull()), f"{out_dir}/quarantine/{name}")
        write_table(df.where(reason.isNull()), f"{out_dir}/passed/{name}")


def quarantine_report(spark: SparkSession, out_dir: str, names: Sequence[str]) -> DataFrame:
    """Bad rows per (table, reason) as written to the quarantine folders."""
    frames = [
        spark.read.parquet(f"{out_dir}/quarantine/{n}").groupBy("reason").agg(count_rows().alias("bad_rows"))
        .select(F.lit(n).alias("table_name"), "reason", "bad_rows")
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_extracts(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write a clean copy of each extract to ``out_dir/clean/<table>`` and
    its unkeyed rows to ``out_dir/quarantine/<table>``; return per table
    rows_in = unkeyed + repeated + superseded + rows_out.

    Clean rows are the current versions for vehicles and persons and the
    distinct keyed rows for the other extracts. Rows equal in key and
    ``LOAD_TS`` are copies, so the versions of vehicles and persons are
    counted by these columns alone; the other counts come from the files
    written.
    """
    rows = []
    for name, df in tables.items():
        keys = EXTRACT_KEYS[name]
        versioned = name in ("units", "primary_person")
        clean_path, bad_path = f"{out_dir}/clean/{name}", f"{out_dir}/quarantine/{name}"
        write_table(df.where(unkeyed_reason(df.select(*keys)).isNotNull()), bad_path)
        write_table(latest_versions(df, keys) if versioned else keyed(df, keys).distinct(), clean_path)
        tag = F.lit(name).alias("table_name")
        count = lambda table, column: table.agg(count_rows().alias(column)).select(tag, column)
        out = count(spark.read.parquet(clean_path), "rows_out")
        distinct = count(keyed(df, keys).select(*keys, "LOAD_TS").distinct(), "distinct_keyed") if versioned else \
            out.withColumnRenamed("rows_out", "distinct_keyed")
        # One-row aggregates joined on the table name.
        rows.append(count(df, "rows_in").join(count(spark.read.parquet(bad_path), "unkeyed"), "table_name")
                    .join(distinct, "table_name").join(out, "table_name"))
    stats = rows[0]
    for r in rows[1:]:
        stats = stats.unionByName(r)
    return stats.select(
        "table_name", "rows_in", "unkeyed",
        (F.col("rows_in") - F.col("unkeyed") - F.col("distinct_keyed")).alias("repeated"),
        (F.col("distinct_keyed") - F.col("rows_out")).alias("superseded"),
        "rows_out",
    )


# --- publishing and export -----------------------------------------------

def _month_fingerprints(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.groupBy("crash_month").agg(
        count_rows().alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("digest"),
    )


def publish_units_by_month(spark: SparkSession, units: DataFrame, path: str) -> DataFrame:
    """Publish current vehicle versions at ``path`` partitioned by UTC crash
    month. A rerun rewrites only the months whose rows changed (compared by
    row count and an order-independent digest of the rows); other month
    folders are left untouched, and a month that lost its last vehicle is
    left with no rows. Returns per-month units and crashes of the published
    table."""
    shared_root(spark)
    current = current_units(units).withColumn("crash_month", L.utc_month("CRASH_TS")).checkpoint()
    cols = [c for c in current.columns if c != "crash_month"]
    stored = read_table(spark, path)
    if stored is None:
        write_table(current, path, partition_by=["crash_month"], cluster_by=UNIT_KEY)
    else:
        new = _month_fingerprints(current, cols).withColumn("present", F.lit(True))
        old = _month_fingerprints(stored.select(*cols, "crash_month"), cols)
        differs = ~F.col("new.rows").eqNullSafe(F.col("old.rows")) | ~F.col("new.digest").eqNullSafe(F.col("old.digest"))
        # One row per calendar month: bounded by the time span, not the data.
        changed = new.alias("new").join(old.alias("old"), "crash_month", "full").where(differs).select("crash_month", "present").collect()
        months = [r.crash_month for r in changed if r.present]
        if months:
            write_table(current.where(F.col("crash_month").isin(months)), path,
                        partition_by=["crash_month"], replace_partitions=True, cluster_by=UNIT_KEY)
        for r in changed:
            if not r.present:
                write_table(current.limit(0).drop("crash_month"), f"{path}/crash_month={r.crash_month}")
    # Read with the known schema: a table with no rows has no month folders
    # to infer it from.
    published = spark.read.schema(current.schema).parquet(path)
    return published.groupBy("crash_month").agg(
        count_rows().alias("units"), F.count_distinct("CRASH_ID").alias("crashes")
    )


def export_answers(spark: SparkSession, answers: dict[int, tuple[str, DataFrame]], out_dir: str) -> DataFrame:
    """Write each answer as JSON Lines to ``out_dir/<answer name>``
    (replacing an earlier export; NULL fields kept) and report the records
    written, read back from the written datasets."""
    frames = []
    for number, (name, df) in sorted(answers.items()):
        path = f"{out_dir}/{name}"
        write_json(df, path, single_file=True)
        back = spark.read.schema(df.schema).json(path)
        frames.append(back.agg(count_rows().alias("rows_written"))
                      .select(F.lit(number).cast("int").alias("analysis"), "rows_written"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_crash_summary(summary: DataFrame, path: str) -> DataFrame:
    write_table(summary, path)
    return summary.sparkSession.read.parquet(path)


__all__ = [
    "clean_extracts",
    "export_answers",
    "publish_units_by_month",
    "quarantine_report",
    "quarantine_unkeyed",
    "write_crash_summary",
    "write_current_versions",
]
