"""Crash-level joins.

A crash exists only as a ``CRASH_ID`` shared by the extracts, so joining two
extracts at crash level is many-to-many: a crash with ``m`` vehicles and
``n`` persons yields ``m * n`` pairs. Several analyses count such pairs (or
triples). Materialising them is quadratic in the size of a crash, and one
catch-all crash can hold a large share of all vehicles, which would put
most of the join output in a single task.

:func:`crash_product_counts` counts the pairs without building them: each
side is first reduced to one row per (crash, grouping values) with its row
count -- Spark does this with a map-side partial aggregation, so even the
hottest crash leaves each task as one row per distinct value -- and the
reduced sides are joined and their counts multiplied (eager aggregation,
Yan and Larson, VLDB 1995). The result equals ``count(*)`` over the plain
join exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.counting import count_rows


def per_crash_counts(df: DataFrame, cols: Sequence[str] = (), key: str = "CRASH_ID",
                     name: str = "n") -> DataFrame:
    """Rows per (crash, ``cols``), non-NULL crashes only."""
    return df.where(F.col(key).isNotNull()).groupBy(key, *cols).agg(count_rows().alias(name))


def crash_product_counts(sides: Sequence[tuple[DataFrame, Sequence[str]]], key: str = "CRASH_ID",
                         name: str = "count") -> DataFrame:
    """Count the tuples of a crash-level join of several tables.

    ``sides`` lists (table, grouping columns) pairs. The result has one row
    per combination of grouping values that occurs in the join, with
    ``name`` = the number of joined tuples (one row from each table, all of
    the same non-NULL ``key``). NULL grouping values are values like any
    other. Grouping column names must differ between sides.
    """
    reduced = []
    weights = []
    for i, (df, cols) in enumerate(sides):
        w = f"_n{i}"
        reduced.append(per_crash_counts(df, list(cols), key, w))
        weights.append(F.col(w))
    joined = reduce(lambda a, b: a.join(b, key, "inner"), reduced)
    groups = [c for _, cols in sides for c in cols]
    product = reduce(lambda a, b: a * b, weights)
    if not groups:
        return joined.agg(F.sum(product).alias(name))
    return joined.groupBy(*groups).agg(F.sum(product).alias(name))


def crashes_having(df: DataFrame, key: str = "CRASH_ID") -> DataFrame:
    """Distinct non-NULL crash ids of ``df``."""
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def crashes_in_both(left: DataFrame, right: DataFrame, key: str = "CRASH_ID") -> DataFrame:
    """Distinct non-NULL crash ids present in both tables (existence only:
    a left-semi join, so no pair is ever built).

    Both sides are reduced to distinct ids first; the reduction runs
    map-side, so a crash with very many rows leaves each task as one row,
    and the join reuses the reductions' partitioning on the id.
    """
    return crashes_having(left, key).join(crashes_having(right, key), key, "left_semi")


def crashes_only_in(left: DataFrame, right: DataFrame, key: str = "CRASH_ID") -> DataFrame:
    """Distinct non-NULL crash ids of ``left`` absent from ``right``."""
    return crashes_having(left, key).join(crashes_having(right, key), key, "left_anti")


def keep_listed(df: DataFrame, col: str, listed: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among the values of ``listed``.

    ``listed`` must be small by construction (a top-k list); it is broadcast.
    NULL never matches, even when NULL is listed.
    """
    return df.join(F.broadcast(listed.select(col).where(F.col(col).isNotNull())), col, "left_semi")
