"""A table of current record versions that takes in new rows batch by batch.

Every batch becomes a folder of its own, holding the newest row per key of
that batch and nothing else, so a merge writes as much as arrives and never
touches stored files. A folder counts once Spark has marked it complete;
what a failed or interrupted merge leaves behind is never read. Readers take
the newest row per key over all complete folders, so older rows that arrive
late change nothing, nor does a batch that is merged again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.versions import latest_versions
from crashlens.sources.storage import write_table


def merge_rows(path: str, batch: DataFrame, keys: Sequence[str], order_col: str = "LOAD_TS", name: object = None) -> None:
    """Add a batch of rows; rows with a NULL key are skipped. A batch with the
    ``name`` of an earlier one takes its place."""
    write_table(latest_versions(batch, keys, order_col), f"{path}/batch-{uuid.uuid4().hex if name is None else name}")


def read_versions(spark: SparkSession, path: str, keys: Sequence[str], order_col: str = "LOAD_TS") -> DataFrame | None:
    """The current versions, or None if nothing was ever merged."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch-*/_SUCCESS")
    complete = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    folders = [m.getPath().getParent().toString() for m in complete or []]
    return latest_versions(spark.read.parquet(*folders), keys, order_col) if folders else None
