from pyspark.sql import functions as F

from crashlens.llm import sharding


def test_every_shard_matches_the_mixture(documents, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 50)
    sizes = {"big": 700, "small": 90, None: 45, "": 3}
    docs, start = None, 0
    for source, n in sizes.items():
        part = documents([(start + i, "x") for i in range(n)], source=source)
        docs, start = part if docs is None else docs.union(part), start + n
    rows = sharding.interleave(docs, 9, seed=1).toPandas()
    assert sorted(rows["doc_id"]) == list(range(sum(sizes.values())))
    per_shard = rows.groupby("shard").size()
    assert len(per_shard) == 9 and per_shard.max() - per_shard.min() <= 1
    for _, g in rows.groupby("shard"):
        assert sorted(g["slot"]) == list(range(len(g)))
    for _, g in rows.groupby("source", dropna=False):
        counts = g.groupby("shard").size().reindex(range(9), fill_value=0)
        assert counts.max() - counts.min() <= 2
    again = sharding.interleave(docs.orderBy(F.desc("doc_id")), 9, seed=1).toPandas()
    place = lambda t: t.set_index("doc_id")[["shard", "slot"]].sort_index()
    assert place(again).equals(place(rows))
    assert not place(sharding.interleave(docs, 9, seed=2).toPandas()).equals(place(rows))


def test_many_small_sources_spread_over_all_shards(documents):
    small = documents([(i, "x") for i in range(300)]).withColumn("source", F.concat(F.lit("site"), "doc_id"))
    rows = sharding.interleave(small.union(documents([(i, "x") for i in range(300, 900)], source="big")), 9).toPandas()
    big = rows[rows["source"] == "big"].groupby("shard").size().reindex(range(9), fill_value=0)
    assert 50 <= big.min() and big.max() <= 83


def test_few_repeated_and_no_rows(documents, crowded):
    rows = sharding.interleave(documents([(1, "a"), (1, "a"), (None, None)]), 5).toPandas()
    assert len(rows) == 3 and rows["shard"].nunique() == 3 and set(rows["slot"]) == {0}
    assert sharding.interleave(documents([]), 5).count() == 0
    row = sharding.interleave(crowded(["a"]), 2).first()
    assert (row.shard, row.slot, row.row, row.doc_id) == (0, 0, "own row", 0)


def test_written_shards(documents, spark, scratch):
    sharding.write_shards(documents(["a"] * 20), f"{scratch}/shards", 4)
    assert spark.read.parquet(f"{scratch}/shards/shard=3").count() == 5
