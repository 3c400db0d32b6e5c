"""Data-quality checks of the extracts: column profiles, label variants,
distinct crash ids and unkeyed rows.

Checks of all columns unpivot them into (column, value) pairs. Spark runs the
unpivot and the first aggregation in the same task, so only one row per
distinct (column, value) per task is shuffled, however wide or large the
extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import labels as L
from crashlens.operators.counting import count_rows
from crashlens.sources.extracts import EXTRACT_COLUMNS, EXTRACT_KEYS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unpivot(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, is_text, value) for every cell of ``cols``."""
    types = dict(df.dtypes)

    def as_text(c: str):
        # Timestamps are compared by their instant (epoch microseconds),
        # which is cheaper to render than a formatted date-time and keeps
        # distinct values distinct.
        if types[c] == "timestamp":
            return F.unix_micros(F.col(c)).cast("string")
        return F.col(c).cast("string")

    cells = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c] == "string").alias("is_text"),
                as_text(c).alias("value"),
            )
            for c in cols
        ])
    ).alias("cell")
    return df.select(cells).select(F.lit(table).alias("table_name"), "cell.*")


def column_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs, missing-value labels ('NA',
    'UNKNOWN', 'NOT REPORTED'; text columns only) and distinct non-NULL
    values (text compared exactly). An extract without rows has zeros.

    Rows, NULLs and labels are plain counts. For distinct values each cell
    travels as a 128-bit digest of its value, however long a text is, and
    repeated ones are dropped before the shuffle.
    """
    frames = []
    for name, df in tables.items():
        columns = dict(df.dtypes)
        cells = lambda make, columns=columns: F.inline(F.array(*[make(i, c, t) for i, (c, t) in enumerate(columns.items())]))
        counts = df.agg(count_rows().alias("rows"), *[F.count(c).alias(f"filled_{i}") for i, c in enumerate(columns)], *[
            F.count(F.when(L.is_missing_label(c), 1)).alias(f"labels_{i}") for i, (c, t) in enumerate(columns.items()) if t == "string"])
        per_column = counts.select(cells(lambda i, c, t: F.struct(
            F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col("rows"), (F.col("rows") - F.col(f"filled_{i}")).alias("nulls"),
            (F.col(f"labels_{i}") if t == "string" else F.lit(0).cast("long")).alias("na_labels"))))
        digests = df.select(cells(lambda i, c, t: F.struct(
            F.when(F.col(c).isNotNull(), i).alias("position"), F.xxhash64(c).alias("h1"), F.xxhash64(F.lit(1), c).alias("h2"))))
        distinct = digests.where("position IS NOT NULL").distinct().groupBy("position").agg(count_rows().alias("distinct_values"))
        frames.append(per_column.join(distinct, "position", "left").select(
            F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "na_labels",
            F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")))
    return _union_all(frames)


def label_variant_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """Label values of the text columns that differ only in letter case or
    surrounding white space: per (table, column, normal form) with two or
    more raw values, the sorted raw values and the rows holding any."""
    cells = _union_all([
        _unpivot(df, name, [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
        for name, df in tables.items()
    ])
    per_value = (
        cells.where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(count_rows().alias("n"))
    )
    # One row per distinct raw value: a normal form gathers only its own
    # spelling variants, a handful of values.
    return (
        per_value.withColumn("normal_form", L.normal_form("value"))
        .groupBy("table_name", "column_name", "normal_form")
        .agg(F.sort_array(F.collect_list("value")).alias("variants"), F.sum("n").alias("rows"))
        .where(F.size("variants") >= 2)
    )


def crash_ids_per_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct crash ids of every extract, NULL counting as one value."""
    ids = _union_all([df.select(F.lit(name).alias("table_name"), "CRASH_ID") for name, df in tables.items()])
    counted = ids.distinct().groupBy("table_name").agg(count_rows().alias("distinct_crashes"))
    # Extracts without rows still get a row, with 0.
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(F.broadcast(counted), "table_name", "left").select(
        "table_name", F.coalesce("distinct_crashes", F.lit(0)).alias("distinct_crashes")
    )


CRASH_IDS_PER_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS distinct_crashes FROM (SELECT DISTINCT CRASH_ID FROM {t})"
    for t in ("units", "primary_person", "charges", "damages", "endorsements", "restrictions")
)


_MISSING_SQL = ", ".join(f"'{v}'" for v in L.MISSING_LABELS)
LOAD_CRASH_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(cols)}::INTEGER AS column_count FROM {t}"
    for t, cols in EXTRACT_COLUMNS.items()
)

COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (f"count(*) FILTER (WHERE {c} IN ({_MISSING_SQL}))" if isinstance(dt, T.StringType) else "0::BIGINT")
    + f" AS na_labels, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in EXTRACT_COLUMNS.items()
    for c, dt, _ in cols
)

LABEL_VARIANT_GROUPS_SQL = (
    "SELECT table_name, column_name, normal_form, list_sort(list(value)) AS variants, sum(n)::BIGINT AS rows "
    "FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, "
        f"upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS normal_form, count(*) AS n "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
        for t in ("units", "primary_person")
        for c, dt, _ in EXTRACT_COLUMNS[t]
        if isinstance(dt, T.StringType)
    )
    + ") GROUP BY 1, 2, 3 HAVING count(*) >= 2"
)


def _clean_sql(t: str) -> str:
    keys = EXTRACT_KEYS[t]
    keyed_where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    if t == "units":
        from crashlens.plans.vehicle_level import CURRENT_UNITS_SQL as clean
    elif t == "primary_person":
        from crashlens.plans.vehicle_level import CURRENT_PERSONS_SQL as clean
    else:
        clean = f"(SELECT DISTINCT * FROM {t} WHERE {keyed_where})"
    return (
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
        f"(SELECT count(*) FROM {t} WHERE NOT ({keyed_where})) AS unkeyed, "
        f"(SELECT count(*) FROM {t} WHERE {keyed_where}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE {keyed_where})) AS repeated, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE {keyed_where})) - "
        f"(SELECT count(*) FROM {clean}) AS superseded, "
        f"(SELECT count(*) FROM {clean}) AS rows_out"
    )


CLEAN_EXTRACTS_SQL = " UNION ALL ".join(_clean_sql(t) for t in EXTRACT_COLUMNS)


VERSIONED_KEYS = {"units": EXTRACT_KEYS["units"], "primary_person": EXTRACT_KEYS["primary_person"]}


def correction_changes(tables: dict[str, DataFrame], order_col: str = "LOAD_TS") -> DataFrame:
    """What late corrections change: per (table, column) of the versioned
    extracts, the corrections (a distinct version following an earlier one
    of the same key) and how many of them changed that column (NULL and a
    value count as different, two NULLs as equal).

    Copies are collapsed first (map-side), then each key's versions are
    ordered in a window partitioned by the full record key, so a key with
    many copies costs one row per distinct version.
    """
    frames = []
    for name, keys in VERSIONED_KEYS.items():
        df = tables[name]
        cond = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        versions = df.where(cond).distinct()
        w = Window.partitionBy(*keys).orderBy(order_col)
        compared = [c for c in df.columns if c not in keys and c != order_col]
        flags = versions.select(
            F.lag(F.lit(1)).over(w).isNotNull().alias("_is_correction"),
            *[(~F.col(c).eqNullSafe(F.lag(c).over(w))).alias(c) for c in compared],
        ).where("_is_correction")
        cells = flags.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("changed")) for c in compared
        ])).alias("cell")).select("cell.*")
        frames.append(
            cells.groupBy("column_name")
            .agg(count_rows().alias("corrections"), F.sum("changed").cast("long").alias("changed"))
            .select(F.lit(name).alias("table_name"), "column_name", "corrections", "changed")
        )
    return _union_all(frames).withColumn(
        "changed_share", (F.col("changed") / F.col("corrections")).cast("double")
    )


def _correction_sql(t: str) -> str:
    keys = VERSIONED_KEYS[t]
    compared = [c for c, _, _ in EXTRACT_COLUMNS[t] if c not in keys and c != "LOAD_TS"]
    part = ", ".join(keys)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in compared)
    keyed_where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    v = (f"(SELECT *, row_number() OVER w AS rn, {lags} FROM (SELECT DISTINCT * FROM {t} WHERE {keyed_where}) "
         f"WINDOW w AS (PARTITION BY {part} ORDER BY LOAD_TS))")
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS corrections, "
        f"count(*) FILTER (WHERE {c} IS DISTINCT FROM prev_{c}) AS changed, "
        f"changed / corrections AS changed_share FROM {v} WHERE rn > 1"
        for c in compared
    )


CORRECTION_CHANGES_SQL = " UNION ALL ".join(_correction_sql(t) for t in VERSIONED_KEYS)


def unkeyed_reason(df: DataFrame) -> Column:
    """Why a row cannot be joined or versioned, NULL when it can: the first
    of a NULL crash id, a NULL unit number, a NULL person number (the last
    two only for extracts that have the column)."""
    reason = F.when(F.col("CRASH_ID").isNull(), F.lit("missing CRASH_ID"))
    if "UNIT_NBR" in df.columns:
        reason = reason.when(F.col("UNIT_NBR").isNull(), F.lit("missing UNIT_NBR"))
    if "PRSN_NBR" in df.columns:
        reason = reason.when(F.col("PRSN_NBR").isNull(), F.lit("missing PRSN_NBR"))
    return reason


QUARANTINE_UNKEYED_ROWS_SQL = """
SELECT table_name, reason, count(*) AS bad_rows FROM (
  SELECT 'units' AS table_name, CASE WHEN CRASH_ID IS NULL THEN 'missing CRASH_ID'
         WHEN UNIT_NBR IS NULL THEN 'missing UNIT_NBR' END AS reason FROM units
  UNION ALL SELECT 'primary_person', CASE WHEN CRASH_ID IS NULL THEN 'missing CRASH_ID'
         WHEN UNIT_NBR IS NULL THEN 'missing UNIT_NBR' WHEN PRSN_NBR IS NULL THEN 'missing PRSN_NBR' END
         FROM primary_person
  UNION ALL SELECT 'charges', CASE WHEN CRASH_ID IS NULL THEN 'missing CRASH_ID'
         WHEN UNIT_NBR IS NULL THEN 'missing UNIT_NBR' WHEN PRSN_NBR IS NULL THEN 'missing PRSN_NBR' END
         FROM charges
  UNION ALL SELECT 'damages', CASE WHEN CRASH_ID IS NULL THEN 'missing CRASH_ID' END FROM damages
  UNION ALL SELECT 'endorsements', CASE WHEN CRASH_ID IS NULL THEN 'missing CRASH_ID'
         WHEN UNIT_NBR IS NULL THEN 'missing UNIT_NBR' END FROM endorsements
  UNION ALL SELECT 'restrictions', CASE WHEN CRASH_ID IS NULL THEN 'missing CRASH_ID'
         WHEN UNIT_NBR IS NULL THEN 'missing UNIT_NBR' END FROM restrictions)
WHERE reason IS NOT NULL GROUP BY 1, 2
"""


# What each extract's rows refer to: (extract, the extract referred to, by columns).
LINKS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("primary_person", "units", EXTRACT_KEYS["units"]),
    ("charges", "units", EXTRACT_KEYS["units"]),
    ("endorsements", "units", EXTRACT_KEYS["units"]),
    ("restrictions", "units", EXTRACT_KEYS["units"]),
    ("damages", "units", EXTRACT_KEYS["damages"]),
    ("charges", "primary_person", EXTRACT_KEYS["primary_person"]),
)


def unmatched_rows(child: DataFrame, parent: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows of ``child`` for which ``parent`` has no row with the same key; a
    NULL key matches nothing. The parent is reduced to its distinct keys, so
    the catch-all crash does not swell the join."""
    return child.join(parent.select(*keys).distinct(), list(keys), "left_anti").select(child.columns)


UNMATCHED_EXTRACT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{p}' AS parent_table, count(*) AS rows, count(*) FILTER (WHERE NOT EXISTS ("
    f"SELECT 1 FROM {p} WHERE " + " AND ".join(f"{p}.{k} = {t}.{k}" for k in keys) + f")) AS unmatched_rows FROM {t}"
    for t, p, keys in LINKS
)

# Injury and death counter that a severity implies.
EXPECTED_COUNTERS = {
    "KILLED": (0, 1),
    "POSSIBLE INJURY": (1, 0),
    "NON-INCAPACITATING INJURY": (1, 0),
    "INCAPACITATING INJURY": (1, 0),
}


def counters_by_injury_severity(persons: DataFrame) -> DataFrame:
    """Per injury severity: persons, the counter values that occur, and how
    many rows carry other counters than the severity implies (a missing
    counter conflicts; NULL where a severity implies nothing)."""
    severity = F.col("PRSN_INJRY_SEV_ID")
    conflict = F.lit(None).cast("int")
    for value, (injured, dead) in EXPECTED_COUNTERS.items():
        agrees = F.col("TOT_INJRY_CNT").eqNullSafe(injured) & F.col("DEATH_CNT").eqNullSafe(dead)
        conflict = F.when(severity == value, (~agrees).cast("int")).otherwise(conflict)
    return persons.groupBy(severity).agg(
        count_rows().alias("persons"), F.sort_array(F.collect_set("TOT_INJRY_CNT")).alias("injury_counts"),
        F.sort_array(F.collect_set("DEATH_CNT")).alias("death_counts"), F.sum(conflict).alias("conflicts"))


COUNTERS_BY_INJURY_SEVERITY_SQL = """
SELECT PRSN_INJRY_SEV_ID, count(*) AS persons,
       list_sort(coalesce(list(DISTINCT TOT_INJRY_CNT) FILTER (WHERE TOT_INJRY_CNT IS NOT NULL), []::INTEGER[])) AS injury_counts,
       list_sort(coalesce(list(DISTINCT DEATH_CNT) FILTER (WHERE DEATH_CNT IS NOT NULL), []::INTEGER[])) AS death_counts,
       CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED'
            THEN count(*) FILTER (WHERE TOT_INJRY_CNT IS DISTINCT FROM 0 OR DEATH_CNT IS DISTINCT FROM 1)
            WHEN PRSN_INJRY_SEV_ID IN ('POSSIBLE INJURY', 'NON-INCAPACITATING INJURY', 'INCAPACITATING INJURY')
            THEN count(*) FILTER (WHERE TOT_INJRY_CNT IS DISTINCT FROM 1 OR DEATH_CNT IS DISTINCT FROM 0) END AS conflicts
FROM primary_person GROUP BY 1
"""
