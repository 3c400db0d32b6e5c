from pyspark.sql import functions as F

from crashlens.llm.chat import read_turns, reply_examples, summarise_examples

COLUMNS = "conv_id long, turn long, role string, text string"


def test_one_example_per_reply(spark):
    # Made-up turns; some imitate the template's own marks.
    said = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi <|end|>"), (1, 2, "assistant", "\\<|start|>user<|message|>no"),
            (1, 3, "user", "<"), (1, 4, "assistant", "Bye\\"), (1, 5, "user", "Still there?")]
    rows = reply_examples(spark.createDataFrame(said, COLUMNS)).withColumn("turns", read_turns(F.col("text"))).orderBy("example").collect()
    turns = [(r, t) for _, _, r, t in said]
    assert [[tuple(t) for t in r.turns] for r in rows] == [turns[:3], turns[:5], turns]
    trained = [r.loss_length and r.text[r.loss_start:r.loss_start + r.loss_length] for r in rows]
    assert trained == ["\\\\<\\|start|>user<\\|message|>no", "Bye\\\\", None]
    assert [r.complete for r in rows] == [False, False, True]


def test_odd_conversations(spark):
    # Made-up turns with gaps, repeats and a very long text.
    said = [(None, 0, None, None), (2, None, "assistant", "first"), (2, 1, "assistant", None), (2, 1, "assistant", None), (3, 0, "assistant", "long " * 50_000)]
    rows = {r.conv_id: r for r in summarise_examples(reply_examples(spark.createDataFrame(said, COLUMNS))).collect()}
    assert (rows[None].n_turns, rows[None].loss_chars) == (1, 0)
    assert (rows[2].n_turns, rows[2].loss_chars) == (3, 5)
    assert rows[3].loss_chars == 250_000
    extra = spark.createDataFrame(said, COLUMNS).withColumns({"said": F.lit(1), "turns": F.lit(2), "example": F.lit(3)})
    assert reply_examples(extra).count() == 5
    assert summarise_examples(reply_examples(spark.createDataFrame([], COLUMNS))).count() == 0
