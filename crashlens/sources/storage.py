"""Shared storage locations and Spark sinks.

Jobs that write tables, quarantine folders or streaming checkpoints need a
folder every executor can reach. The library takes it from the session's
``spark.checkpoint.dir`` (the cluster's shared checkpoint folder) unless the
caller passes an explicit location. A machine-local temporary folder is only
chosen when the setting is unset *and* Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` (or the
    SparkContext checkpoint folder). In local mode, when neither is set, a new
    temporary folder is made and installed as the checkpoint folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="crashlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Version of the layout of job outputs and streaming checkpoints. It changes
# whenever a job's table or state format changes, so a new release never
# resumes a checkpoint written in an incompatible format.
LAYOUT_VERSION = "layout-3"


def job_dir(spark: SparkSession, job: str, source: object) -> str:
    """A stable folder for ``job`` run over ``source``: reruns on the same
    input land in the same place, so they replace rather than accumulate,
    and streams resume from their checkpoints."""
    tag = hashlib.sha1(str(source).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/crashlens/{LAYOUT_VERSION}/{job}/{tag}"


def write_json(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``df`` as JSON Lines, replacing an earlier output at ``path``.
    NULL fields are written as ``null`` rather than dropped."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_result(df: DataFrame, out_dir: str, name: str) -> str:
    """Write one named result as a JSON dataset at ``out_dir/name``
    (replacing an earlier one, NULL fields kept); returns its path."""
    path = f"{out_dir.rstrip('/')}/{name}"
    write_json(df, path)
    return path


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                replace_partitions: bool = False, cluster_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet at ``path``.

    A partitioned table is range-partitioned on the partition columns (then
    ``cluster_by``) first, so each task writes one contiguous slice and the
    file count stays near the task count instead of tasks times
    partitions. With ``replace_partitions``, only the partitions present in
    ``df`` are replaced (dynamic partition overwrite): Spark stages the new
    files and swaps them in at commit, so a failed job leaves the table as
    it was.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
