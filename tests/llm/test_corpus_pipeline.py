import corpus_pipeline
from tests.llm.test_quality_rules import PROSE

ITEM = "Which lighthouse guards the northern entrance of the old fishing harbour? The red lighthouse on Gull Rock does."


def test_stages_take_effect_in_turn(spark, documents, scratch):
    story = [f"Chapter {i} tells how captain {i} crossed the strait in {i + 3} days, and what {i * 2} sailors saw on island {i}." for i in range(30)]
    texts = [(0, PROSE), (1, PROSE), (2, "Home | News | Sport | Contact\n" * 9), (3, "\n".join(story)), (4, f"{ITEM}\n" + " ".join(story[:3]).replace("captain", "admiral")),
             (5, None), (6, "\n".join(s.replace("sailors", "whales").replace("days", "weeks") for s in story))]
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{n}")
        columns, docs = docs.columns, spark.read.parquet(f"{scratch}/{n}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert n == 4 or docs.columns == columns
    assert left == [{0, 1, 3, 4, 6}, {0, 3, 4, 6}, {0, 3, 4, 6}, {0, 3, 6}, {0, 3, 6}]
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()


def test_no_documents(spark, documents, scratch):
    documents([]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_missing_and_repeated_ids(spark, documents, scratch):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents([(1, PROSE), (1, PROSE), (2, PROSE), (None, PROSE), (3, ITEM), (3, ITEM), (None, ITEM)])
    ids = lambda df: sorted((r.doc_id for r in df.collect()), key=str)
    assert ids(corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)) == [1, 1, 3, 3, None, None]
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)) == [1, 1, 2, None, None]
