"""Shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked there; the
rank as a fraction of the source's size spreads every source evenly over the
interval from 0 to 1. Each source starts at an offset of its own, so that the
few rows of many small sources do not all meet in the same place. Rows in the
order of that fraction are cut into shards of equal row counts, so each shard
takes its proportion of every source.

Both rankings work in slices of the interval. A slice holds about
``SLICE_ROWS`` rows however large a source is; ranks continue from slice to
slice through one small table of their row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import read, with_new_columns
from crashlens.sources.storage import shared_root

SLICE_ROWS = 4_000


def _ranked(rows: DataFrame, within: list[str], position: Column, order: list[Column], slices: int, name: str) -> DataFrame:
    """Number rows from 0 in ``order`` within each ``within`` group;
    ``position``, between 0 and 1, must rise with that order."""
    sliced = rows.withColumn("_slice", F.least(F.floor(position * slices), F.lit(slices - 1)))
    group = [*within, "_slice"]
    sizes = sliced.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1
    return sliced.withColumn("_local", local).join(starts, group).withColumn(
        name, F.col("_start") + F.col("_local")).drop("_slice", "_local", "_start")


def interleave(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with shard (int, 0 to ``shards`` - 1) and slot (long, the
    place in the shard, from 0 without gaps).

    Row counts of shards differ by one at most, and so nearly do those of
    each source. ``key`` and ``seed`` decide the order; rows with equal keys
    lie next to each other in any order. NULL sources form a source of their
    own. Columns named shard or slot are replaced. ``docs`` is written to the
    checkpoint folder once: pass references to long texts, not the texts.
    """
    shared_root(docs.sparkSession)
    drawn = lambda c: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(c)), 11) / float(1 << 53)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
                       F.col(key).alias("_key"), drawn(key).alias("_draw"))
    total = docs.count()
    slices = 1 + total // SLICE_ROWS
    ranked = _ranked(rows, ["_source"], F.col("_draw"), [F.col("_draw"), F.col("_key")], slices, "_rank")
    sizes = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_size"))
    spread = ranked.join(sizes, "_source").withColumn("_part", (F.col("_rank") + drawn("_source")) / F.col("_size")).checkpoint()
    placed = _ranked(spread.withColumn("_all", F.lit(0)), ["_all"], F.col("_part"),
                     [F.col(c) for c in ("_part", "_source", "_key", "_rank")], slices, "_place")
    shard = F.expr(f"_place * {shards}L div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}L")
    dealt = placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first)
    return with_new_columns(dealt, docs.columns, {"shard": F.col("shard").cast("int"), "slot": F.col("slot")})


def write_shards(docs: DataFrame, path: str, shards: int, **how) -> None:
    """Write ``docs`` at ``path`` as one folder per shard, in slot order."""
    interleave(docs, shards, **how).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
