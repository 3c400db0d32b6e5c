"""CSV extracts: nothing is lost in writing and reading, jobs run on them,
and large files are read by several tasks."""

from pyspark.sql import functions as F

from crashlens.plans import jobs
from crashlens.sources.extracts import Extracts, load_crash_tables, read_extract, write_csv
from tests.conftest import normalise


def test_extracts_read_back_unchanged(spark, data_root, scratch):
    for name, table in load_crash_tables(spark, f"{data_root}/odd", register=False).items():
        if name == "charges":  # made-up texts that CSV could garble
            texts = F.explode(F.array(*map(F.lit, ["", " ", " a ", '"', 'a "b", c', "a\nb", "a\r\nb", "\\", 'x\\"', "NA", "\\N", "NULL", "007", ",", "#"])))
            table = table.unionByName(table.limit(1).withColumn("CHARGE", texts))
        write_csv(table, f"{scratch}/{name}.csv", rows_per_file=500)
        back = read_extract(spark, f"{scratch}/{name}.csv", name, "csv", multi_line=True)
        assert back.dtypes == table.dtypes
        assert normalise(back.collect()) == normalise(table.collect())


def test_report_is_the_same_from_csv(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    for name, table in load_crash_tables(spark, folder, register=False).items():
        write_csv(table, f"{scratch}/{name}.csv")
    moved = Extracts("/nowhere", "csv", tuple((n, f"{scratch}/{n}.csv") for n in ("units", "primary_person", "charges", "damages")), True)
    assert jobs.analysis_report(spark, moved).collect() == jobs.analysis_report(spark, folder).collect()
    rows = jobs.report_answers(spark, moved).collect()
    assert {r.analysis for r in rows} == set(range(1, 11))
    makes = jobs.top_makes_speeding_licensed(spark, folder).collect()
    assert {(r.label, r["count"]) for r in rows if r.analysis == 10} == {(r.VEH_MAKE_ID, r["count"]) for r in makes}
    assert [r.position for r in rows if r.analysis == 10] == list(range(1, len(makes) + 1))


def test_a_large_file_is_split(spark, scratch):
    spark.range(200_000).select(F.col("id").alias("CRASH_ID"), F.lit("FENCE").alias("DAMAGED_PROPERTY")).coalesce(1).write.csv(f"{scratch}/d", header=True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        assert read_extract(spark, f"{scratch}/d", "damages", "csv").rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
