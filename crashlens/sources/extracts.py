"""Reading the crash extracts.

Each extract is read by column *name*: the loader selects the known columns,
casts them to their declared types and keeps any extra column as read. A
positional schema is never applied, because extracts from different systems
order their columns differently and a positional schema would silently bind
the wrong column.

Identifiers are 64-bit integers, counters 32-bit integers, labels strings.
Labels are kept exactly as keyed in: no trimming, no case folding, and the
label ``NA`` stays distinct from SQL NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()

# Declared columns of each extract: (name, type, required by the report).
EXTRACT_COLUMNS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "units": [
        ("CRASH_ID", LONG, True),
        ("UNIT_NBR", LONG, False),
        ("UNIT_DESC_ID", STR, False),
        ("VEH_PARKED_FL", STR, False),
        ("VEH_HNR_FL", STR, True),
        ("VEH_LIC_STATE_ID", STR, True),
        ("VIN", STR, False),
        ("VEH_MOD_YEAR", INT, False),
        ("VEH_COLOR_ID", STR, True),
        ("VEH_MAKE_ID", STR, True),
        ("VEH_BODY_STYL_ID", STR, True),
        ("FIN_RESP_TYPE_ID", STR, True),
        ("VEH_DMAG_SCL_1_ID", STR, True),
        ("VEH_DMAG_SCL_2_ID", STR, True),
        ("CONTRIB_FACTR_1_ID", STR, False),
        ("CONTRIB_FACTR_2_ID", STR, False),
        ("CONTRIB_FACTR_P1_ID", STR, False),
        ("TOT_INJRY_CNT", INT, True),
        ("DEATH_CNT", INT, True),
        ("CRASH_TS", TS, False),
        ("LOAD_TS", TS, False),
    ],
    "primary_person": [
        ("CRASH_ID", LONG, True),
        ("UNIT_NBR", LONG, False),
        ("PRSN_NBR", LONG, False),
        ("PRSN_TYPE_ID", STR, True),
        ("PRSN_INJRY_SEV_ID", STR, True),
        ("PRSN_AGE", INT, False),
        ("PRSN_ETHNICITY_ID", STR, True),
        ("PRSN_GNDR_ID", STR, True),
        ("PRSN_AIRBAG_ID", STR, True),
        ("PRSN_ALC_RSLT_ID", STR, True),
        ("PRSN_BAC_TEST_RSLT", STR, False),
        ("TOT_INJRY_CNT", INT, False),
        ("DEATH_CNT", INT, True),
        ("DRVR_LIC_TYPE_ID", STR, True),
        ("DRVR_LIC_STATE_ID", STR, True),
        ("DRVR_LIC_CLS_ID", STR, False),
        ("DRVR_ZIP", STR, True),
        ("LOAD_TS", TS, False),
    ],
    "charges": [
        ("CRASH_ID", LONG, True),
        ("UNIT_NBR", LONG, False),
        ("PRSN_NBR", LONG, False),
        ("CHARGE", STR, True),
        ("CITATION_NBR", STR, False),
        ("LOAD_TS", TS, False),
    ],
    "damages": [
        ("CRASH_ID", LONG, True),
        ("DAMAGED_PROPERTY", STR, True),
    ],
    "endorsements": [
        ("CRASH_ID", LONG, True),
        ("UNIT_NBR", LONG, False),
        ("DRVR_LIC_ENDORS_ID", STR, False),
    ],
    "restrictions": [
        ("CRASH_ID", LONG, True),
        ("UNIT_NBR", LONG, False),
        ("DRVR_LIC_RESTRIC_ID", STR, False),
    ],
}

EXTRACT_NAMES: tuple[str, ...] = tuple(EXTRACT_COLUMNS)

# Key columns that identify a record of each extract (versions aside).
EXTRACT_KEYS: dict[str, tuple[str, ...]] = {
    "units": ("CRASH_ID", "UNIT_NBR"),
    "primary_person": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    "charges": ("CRASH_ID", "UNIT_NBR"),
    "damages": ("CRASH_ID",),
    "endorsements": ("CRASH_ID", "UNIT_NBR"),
    "restrictions": ("CRASH_ID", "UNIT_NBR"),
}


class MissingColumnError(ValueError):
    """An extract lacks a column that the analyses need."""


def extract_schema(table: str) -> T.StructType:
    """The declared schema of an extract, for readers that must not infer
    (streaming sources in particular)."""
    return T.StructType([T.StructField(n, t, True) for n, t, _ in EXTRACT_COLUMNS[table]])


def conform(df: DataFrame, table: str, *, text_input: bool = False) -> DataFrame:
    """Select and type the declared columns of ``table`` by name.

    Extra columns are kept unchanged after the declared ones. A missing
    required column raises :class:`MissingColumnError`; a missing optional
    column is simply absent. With ``text_input`` (CSV), numbers and times
    are read leniently: an unreadable cell becomes NULL instead of failing
    the job, so a label keyed into a counter column cannot stop the report.
    """
    types = {f.name: f.dataType for f in df.schema.fields}  # one schema fetch
    present = {c.upper(): c for c in types}
    missing = [n for n, _, req in EXTRACT_COLUMNS[table] if req and n.upper() not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {', '.join(missing)}")
    declared = {n.upper() for n, _, _ in EXTRACT_COLUMNS[table]}
    out = []
    for name, dtype, _ in EXTRACT_COLUMNS[table]:
        src = present.get(name.upper())
        if src is None:
            continue
        ref = "`" + src.replace("`", "``") + "`"
        if text_input and dtype != STR:
            out.append(f"try_cast(trim({ref}) AS {dtype.simpleString()}) AS {name}")
        elif types[src] != dtype:
            out.append(f"CAST({ref} AS {dtype.simpleString()}) AS {name}")
        else:
            out.append(f"{ref} AS {name}")
    extras = ["`" + c.replace("`", "``") + "`" for c in types if c.upper() not in declared]
    # One call builds the whole projection.
    return df.selectExpr(*out, *extras)


def extract_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def csv_reader(spark: SparkSession, multi_line: bool = False) -> DataFrameReader:
    """Reads CSV with a header row. An empty cell is NULL, a quoted empty one
    an empty text. With ``multi_line`` quoted text may hold line breaks, and
    each file is read by a single task; otherwise large files are split."""
    # U+FFFF is no character, so no text is taken for the mark of a missing value.
    return spark.read.options(header=True, multiLine=multi_line, escape='"', nullValue="\uffff")


def read_csv(spark: SparkSession, path: str, table: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or folder with a header row.

    For a known extract the columns are bound by name and typed as
    declared (see :func:`conform`); any other table is read with inferred
    types, as a quick look at an unfamiliar file would.
    """
    if table is not None:
        return read_extract(spark, path, table, "csv", multi_line)
    return csv_reader(spark, multi_line).option("inferSchema", True).csv(path)


def read_extract(spark: SparkSession, path: str, table: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read one extract from ``path`` (Parquet or CSV with a header row)."""
    if fmt == "parquet":
        return conform(spark.read.parquet(path), table)
    if fmt == "csv":
        return conform(csv_reader(spark, multi_line).csv(path), table, text_input=True)
    raise ValueError(f"unsupported extract format {fmt!r}")


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write an extract as CSV that reads back unchanged, in files small
    enough to be read by a task each."""
    df.write.options(
        header=True, escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", maxRecordsPerFile=rows_per_file).csv(path)


@dataclass(frozen=True)
class Extracts:
    """Where the extracts lie, for jobs whose input is not a folder of
    Parquet extracts: their format, and paths of single ones by name."""

    folder: str
    fmt: str = "parquet"
    paths: tuple[tuple[str, str], ...] = ()
    multi_line: bool = False


def load_crash_tables(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    *,
    tables: tuple[str, ...] = EXTRACT_NAMES,
    paths: dict[str, str] | None = None,
    register: bool = True,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Read the named extracts and, with ``register``, expose each as a
    temporary view under its extract name.

    All six extracts are read by default, including the two licence
    extracts that the report does not use, so that a broken file fails the
    load rather than a later job. Reading is lazy apart from Parquet footers.
    """
    loaded: dict[str, DataFrame] = {}
    for name in tables:
        path = (paths or {}).get(name) or extract_path(source_dir, name, fmt)
        df = read_extract(spark, path, name, fmt, multi_line)
        if register:
            df.createOrReplaceTempView(name)
        loaded[name] = df
    return loaded


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded extract: its name, all of its rows (repeats and
    NULL keys included) and its number of columns. All counts are computed
    in a single Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast(INT).alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

