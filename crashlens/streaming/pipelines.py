"""Structured Streaming jobs over arriving extract files.

Every job declares the extract schema up front (a stream never infers),
records its progress in a checkpoint folder and writes through a sink that
makes a replayed micro-batch harmless:

* append-only results use the file sink, whose commit log makes each batch
  visible exactly once;
* merges, de-duplication and alerts use ``foreachBatch`` with one folder per
  batch, so a batch replayed after a failure changes nothing;
* running aggregates keep their state in the checkpoint's state store and
  rewrite a small result table from the complete state.

Jobs run with ``availableNow``: they process everything that has arrived,
then stop. Started again later, they resume from the checkpoint and only
process files that arrived in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.labels import utc_date, utc_month
from crashlens.operators.versions import UNIT_KEY
from crashlens.plans.maintenance import is_missing_table, read_table
from crashlens.sources.extracts import extract_schema
from crashlens.sources.version_store import merge_rows


def stream_path(source_dir: str, table: str) -> str:
    """Path pattern of an extract for a file stream. The pattern matches the
    extract whether it is a single Parquet file or a folder of files."""
    return f"{source_dir.rstrip('/')}/{{{table}.parquet}}"


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(extract_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(source_dir, table))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append every arriving row to the Parquet table ``target`` exactly
    once, across stops and restarts."""
    _run(stream.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def keep_current_versions(stream: DataFrame, target: str, checkpoint: str, keys: Sequence[str] = UNIT_KEY) -> None:
    """Merge each micro-batch into the version store ``target``: a newer row
    replaces the stored one, an older one never does, and a replayed batch
    takes the place of its first attempt."""
    _run(stream.writeStream.foreachBatch(lambda batch, n: merge_rows(target, batch, keys, name=n)), checkpoint)


def drop_repeats(stream: DataFrame, target: str, checkpoint: str, time_col: str = "LOAD_TS") -> None:
    """Forward each distinct row once (all columns equal, NULLs equal),
    however far apart its copies arrive.

    Copies share their arrival time, so a batch is compared only with the
    stored rows of its own arrival months; no state grows with history. Each
    batch writes its own folder, which a replay replaces.
    """
    def forward(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.coalesce(utc_month(time_col), F.lit("1970-01-01").cast("date"))
        fresh = batch.distinct().withColumn("arrival_month", month)
        stored = read_table(spark, target)
        if stored is not None:
            # Calendar months: as many as the batch spans, not as many as its rows.
            months = [r[0] for r in batch.select(month).distinct().collect()]
            seen = stored.where((F.col("batch_id") < batch_id) & F.col("arrival_month").isin(months)).alias("seen")
            same = F.lit(True)
            for c in batch.columns:
                same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}"))
            fresh = fresh.alias("new").join(seen, same, "left_anti")
        fresh.write.mode("overwrite").partitionBy("arrival_month").parquet(f"{target}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(forward), checkpoint)


def first_alerts(stream: DataFrame, condition, keys: Sequence[str], target: str, checkpoint: str,
                 time_col: str = "LOAD_TS", name: str = "alert_load_ts") -> None:
    """One alert per key with a row that meets ``condition``, stamped with
    the earliest ``time_col`` of such rows.

    The earliest time per key is streaming state, one entry per alerted key.
    A batch writes a key only when it is new or when an earlier-stamped row
    has come late; :func:`read_alerts` then takes the earliest. Each batch
    writes its own folder, which a replay replaces.
    """
    for k in keys:
        condition = condition & F.col(k).isNotNull()
    # The time of the batch tells whether the earliest row came with it.
    hits = stream.where(condition).withColumn("_batch", F.current_timestamp())
    earliest = hits.groupBy(*keys).agg(F.min(F.struct(time_col, "_batch")).alias("_first"), F.max("_batch").alias("_last")).where(
        F.col("_first._batch") == F.col("_last")).select(*keys, F.col(f"_first.{time_col}").alias(name))

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    _run(earliest.writeStream.outputMode("update").foreachBatch(raise_alerts), checkpoint)


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream's target table, read with its known schema; empty when no
    batch has written it yet (nothing has arrived)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if is_missing_table(exc):
            return spark.createDataFrame([], schema)
        raise


def read_alerts(spark: SparkSession, target: str, keys: Sequence[str], name: str = "alert_load_ts") -> DataFrame:
    """The alerts raised so far (empty before the first batch)."""
    fields = [T.StructField(k, T.LongType()) for k in keys] + [T.StructField(name, T.TimestampType())]
    return read_target(spark, target, T.StructType(fields)).groupBy(*keys).agg(F.min(name).alias(name))


def running_counts(aggregated: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the aggregation's state in the checkpoint and rewrite the small
    result table ``target`` from the complete state after every batch."""
    def publish(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(target)

    _run(aggregated.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def count_per_make(units: DataFrame) -> DataFrame:
    return units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("count"))


def hourly_arrivals(streams: dict[str, DataFrame], time_col: str = "LOAD_TS") -> DataFrame:
    """Rows per (table, arrival hour) over several streams, every row
    counted (no watermark, so nothing is dropped as late)."""
    parts = [s.select(F.lit(name).alias("table_name"), F.col(time_col).alias("ts")) for name, s in streams.items()]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return (
        merged.groupBy("table_name", F.window("ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("table_name", F.col("w.start").alias("arrival_hour"), "rows")
    )


def daily_counts_watermarked(units: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Units per crash day. A day is closed, emitted once and its state
    dropped when the watermark (latest crash time seen minus ``lateness``)
    passes its end; rows for a closed day are dropped as late."""
    return (
        units.withWatermark("CRASH_TS", lateness)
        .groupBy(F.window("CRASH_TS", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("units"))
        .select(utc_date(F.col("w.start")).alias("crash_date"), "units")
    )


def charges_with_units(charges: DataFrame, units: DataFrame, gap: str = "30 days",
                       lateness: str = "1200 days") -> DataFrame:
    """Charges joined to the unit rows of the same vehicle that arrived
    within ``gap`` of the charge. Both sides are watermarked on arrival
    time, so Spark can drop join state older than ``gap`` plus
    ``lateness``, and rows that come later than that are lost. The default
    covers extracts delivered in any order over three years; a feed that
    delivers in order needs no more than its longest delay."""
    c = charges.withWatermark("LOAD_TS", lateness).select(
        F.col("CRASH_ID").alias("c_crash"), F.col("UNIT_NBR").alias("c_unit"), "PRSN_NBR", "CHARGE",
        F.col("LOAD_TS").alias("charge_load_ts"),
    )
    u = units.withWatermark("LOAD_TS", lateness).select(
        "CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", F.col("LOAD_TS").alias("unit_load_ts"),
    )
    cond = (
        (F.col("c_crash") == F.col("CRASH_ID"))
        & (F.col("c_unit") == F.col("UNIT_NBR"))
        & (F.col("charge_load_ts") >= F.col("unit_load_ts") - F.expr(f"INTERVAL {gap}"))
        & (F.col("charge_load_ts") <= F.col("unit_load_ts") + F.expr(f"INTERVAL {gap}"))
    )
    return c.join(u, cond, "inner").select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "charge_load_ts",
        "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "unit_load_ts",
    )
