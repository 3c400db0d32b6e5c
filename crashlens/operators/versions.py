"""Record versions.

Extract rows arrive more than once: exact repeats, and corrections that
carry the same key with a later ``LOAD_TS`` and changed values. The current
version of a record is its row with the greatest ``LOAD_TS``; it replaces
every column (values are never merged across versions). Rows with a NULL
key column cannot be versioned and are left out.

Rows equal in key and ``LOAD_TS`` are copies, so the choice among them is
immaterial and the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
#: What a task of :func:`spread` gets, whatever the size of the table.
ROWS_PER_TASK = 250_000


def keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def latest_versions(df: DataFrame, keys: Sequence[str], order_col: str = "LOAD_TS") -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order_col``.

    Planned as one shuffle on the key with a per-partition group limit
    before it, so repeats and superseded rows are dropped map-side. The key
    is the full record key, never the crash alone, so a crash with very many
    vehicles spreads over many tasks.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (
        keyed(df, keys)
        .withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` to tasks of about ``ROWS_PER_TASK`` rows.

    Left to itself, Spark sizes tasks by their compressed bytes. Narrow rows
    with few different values compress so well that one task gets millions,
    which take many times that size in memory once they are grouped."""
    return df.repartition(df.count() // ROWS_PER_TASK + 1, *columns)


def latest_values(df: DataFrame, keys: Sequence[str], *columns: str, order_col: str = "LOAD_TS") -> DataFrame:
    """``keys`` and ``columns`` of the rows that :func:`latest_versions`
    returns, for a few fixed-width columns: they are found without sorting,
    so that repeats of a record take no memory."""
    # A row without a time is the oldest.
    order = F.coalesce(F.unix_micros(order_col), F.lit(-(1 << 63)))
    return keyed(spread(df, *keys), keys).groupBy(*keys).agg(*(F.max_by(c, order).alias(c) for c in columns))


def current_units(units: DataFrame) -> DataFrame:
    return latest_versions(units, UNIT_KEY)


def current_persons(persons: DataFrame) -> DataFrame:
    return latest_versions(persons, PERSON_KEY)

