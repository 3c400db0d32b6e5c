"""Counting and ranking operators.

Ordering is always deterministic: by count descending, then by the key
columns ascending with NULL last (binary string order). Top-k and rank
ranges use ``orderBy(...).limit`` (optionally ``offset``), which Spark plans
as a per-partition top-k followed by a single small merge, never a full
sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_rows() -> Column:
    return F.count(F.lit(1))


def frequency(df: DataFrame, cols: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per value (or combination of values); NULL forms a group."""
    keys = _names(cols)
    return df.groupBy(*keys).agg(count_rows().alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column, compared exactly; NULL once."""
    return df.select(col).distinct()


def count_distinct_keys(df: DataFrame, key: str = "CRASH_ID", name: str = "count") -> DataFrame:
    """One row: the number of distinct ``key`` values, NULL counting as one
    value when present; 0 for empty input."""
    return df.select(key).distinct().agg(count_rows().alias(name))


def count_order(keys: str | Sequence[str], count_col: str = "count") -> list[Column]:
    """Count descending, then keys ascending with NULL last."""
    return [F.desc(count_col)] + [F.asc_nulls_last(k) for k in _names(keys)]


def top_k(counted: DataFrame, keys: str | Sequence[str], k: int, count_col: str = "count") -> DataFrame:
    """The ``k`` rows with the highest count (fewer when fewer exist)."""
    return counted.orderBy(*count_order(keys, count_col)).limit(k)


def rank_range(counted: DataFrame, keys: str | Sequence[str], first: int, last: int,
               count_col: str = "count") -> DataFrame:
    """Positions ``first`` to ``last`` (one-based, inclusive) in count order."""
    return counted.orderBy(*count_order(keys, count_col)).offset(first - 1).limit(last - first + 1)


def with_position(counted: DataFrame, keys: str | Sequence[str], *, within: str | Sequence[str] = (),
                  count_col: str = "count", name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in count order, within each ``within`` group.

    Ties still get distinct numbers (the keys break them). Without a group
    the numbering runs over the whole input in one task, so only use it on
    a table of known small size (an answer of a few rows); use
    :func:`global_position` for anything larger.
    """
    w = Window.partitionBy(*_names(within)).orderBy(*count_order(keys, count_col))
    return counted.withColumn(name, F.row_number().over(w))


def global_position(counted: DataFrame, keys: str | Sequence[str], count_col: str = "count",
                    name: str = "position") -> DataFrame:
    """Number all rows 1, 2, ... in count order without passing the table
    through one task.

    Rows are range-partitioned on the order (count descending, keys
    ascending, NULL last), numbered within each partition, and shifted by
    the number of rows in the partitions before theirs; those offsets come
    from one count per partition, a table the size of the partition count.
    The keys must identify a row, so the order is total and the numbering
    deterministic. The partition each row lands in is stored and the table
    checkpointed to the shared folder, so the numbering and the partition
    counts read the same assignment (a recomputed range partitioning could
    sample different boundaries).
    """
    from crashlens.sources.storage import shared_root

    shared_root(counted.sparkSession)
    order = count_order(keys, count_col)
    ranged = counted.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_part").agg(count_rows().alias("_rows"))
    # One row per partition: the running total over them is small by construction.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    local = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.withColumn("_local", F.row_number().over(local))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_before")
    )


def first_per_group(counted: DataFrame, group: str | Sequence[str], value: str,
                    count_col: str = "count") -> DataFrame:
    """Keep, per group, the row with the highest count; ties go to the
    smallest ``value``, NULL last.

    Spark plans the row-number filter as a group limit applied before and
    after the shuffle, so each group keeps one candidate per partition.
    """
    w = Window.partitionBy(*_names(group)).orderBy(*count_order(value, count_col))
    return counted.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def most_common_per_group(df: DataFrame, group: str | Sequence[str], value: str,
                          count_col: str = "count") -> DataFrame:
    """For each group, its most frequent ``value`` (NULL being a candidate)
    and that count. Ties go to the smallest value, NULL last."""
    groups = _names(group)
    return first_per_group(frequency(df, [*groups, value], count_col), groups, value, count_col)


def top_k_per_group(counted: DataFrame, group: str | Sequence[str], keys: str | Sequence[str], k: int,
                    count_col: str = "count", name: str = "position") -> DataFrame:
    """Up to ``k`` rows per group in count order, numbered 1..k."""
    ranked = with_position(counted, keys, within=group, count_col=count_col, name=name)
    return ranked.where(F.col(name) <= k)
