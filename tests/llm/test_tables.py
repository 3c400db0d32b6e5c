import time
from pathlib import Path

from pyspark.sql import functions as F

from crashlens.llm.tables import SHUFFLE_CLEANUP, discard, written


def shuffle_files(spark) -> set[Path]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {p for folder in folders for p in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = written(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    until = time.time() + 20  # Spark deletes them in the background
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert table.count() == 10
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    discard(table)
