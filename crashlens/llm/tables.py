"""Reading the text tables, and small helpers the operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.storage import shared_root

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
#: Spark's setting to delete the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table stored as ``folder/table.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in a new folder under the shared checkpoint
    folder, read back. Later steps start from it, so a lost executor repeats
    nothing that came before, and the shuffle files behind it are deleted at
    once, not when the driver happens to collect its garbage."""
    path, conf = f"{shared_root(df.sparkSession)}/table-{uuid.uuid4().hex}", df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored.stored_at = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` made, once nothing reads them any more."""
    for table in tables:
        jvm, conf = table.sparkSession._jvm, table.sparkSession._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(conf).delete(path, True)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body
    uses it. (Plain reuse of a Column repeats its computation.)"""
    return F.transform(F.array(value), lambda v: body(v))[0]


def words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for blank text, NULL for NULL."""
    return F.array_remove(F.split(text, SPACE), "")


def with_new_columns(packed: DataFrame, columns: list[str], new: dict[str, Column]) -> DataFrame:
    """Unpack the struct ``row`` of ``packed``, which holds ``columns``, and
    put in the ``new`` ones, in place of those of the same name. Packing the
    rows keeps a table's own columns apart from an operator's."""
    old = [new[c].alias(c) if c in new else F.col(f"row.`{c}`").alias(c) for c in columns]
    return packed.select(*old, *(v.alias(c) for c, v in new.items() if c not in columns))
