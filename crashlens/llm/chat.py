"""Chat transcripts as training examples, one for each assistant turn.

An example holds all turns up to its reply, and only the reply is trainable.
Turns after the last reply form a closing example without trainable text, so
that the examples hold every turn.

A turn is written ``<|start|>role<|message|>text<|end|>``. Within roles and
texts a backslash precedes every backslash and every ``|`` after ``<``, so
nothing that a text says can be read as one of the marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def reply_examples(conversations: DataFrame, trainable: str = "assistant", key: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One row per example: conv_id, example (int, from 0), text, and the
    trainable part of it as loss_start (characters before it) and
    loss_length (NULL in a closing example), and complete: whether the
    example holds the whole conversation.

    Turns come in the order of ``turn``, then role and text, so repeated rows
    stay as repeated turns. NULL roles and texts count as empty. Rows with a
    NULL key form one conversation. Other columns are not carried.
    """
    turns = conversations.select(F.col(key).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("said"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    written = whole.select("conv_id", F.transform("said", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE)).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == trainable).alias("reply"))).alias("turns"))
    # An example ends with each reply, and with the last turn.
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda n: F.get(F.col("turns"), n - 1)["reply"] | (n == F.size("turns")))
    last = F.get(F.col("turns"), F.col("end") - 1)
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return (
        written.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
        .select("conv_id", "example", F.concat(context, last["head"]).alias("before"), last["body"].alias("body"), last["reply"].alias("reply"),
                (F.col("end") == F.size("turns")).alias("complete"))
        .select("conv_id", "example", F.concat("before", "body", F.lit(END)).alias("text"),
                F.length("before").alias("loss_start"), F.when(F.col("reply"), F.length("body")).alias("loss_length"), "complete")
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text)."""
    marked = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(START) + 1)), MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(t, MESSAGE, -1)).alias("text")))


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say when read back: n_turns,
    turns_sha256 (of role, line feed, text, line feed for every turn),
    loss_chars and loss_sha256 (of all trainable text, in order), and
    formatted_chars, the length of all examples."""
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    size = F.length("text")
    per_example = examples.select(
        "conv_id", size.cast("long").alias("chars"),
        F.struct("example", F.coalesce(loss, F.lit("")).alias("loss")).alias("reply"),
        F.when(F.col("complete"), read_turns(F.col("text"))).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    per_example = per_example.select("conv_id", "chars", "reply", F.size("turns").alias("n"), F.sha2(said, 256).alias("sha"))
    losses = F.array_join(F.transform(F.sort_array("replies"), lambda r: r["loss"]), "")
    return (
        per_example.groupBy("conv_id").agg(F.max("n").cast("long").alias("n_turns"), F.max("sha").alias("turns_sha256"),
                                           F.collect_list("reply").alias("replies"), F.sum("chars").alias("formatted_chars"))
        .withColumn("loss", losses)
        .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
    )
