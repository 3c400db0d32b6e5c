"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder): the documents its predecessor kept
and the folder of the source tables. Its result is written as Parquet and
read again before the next stage starts, so a lost executor never repeats an
earlier stage. All stages but the last return the columns of documents.

Documents are told apart by doc_id. Those without one can't be named as copies
or leaks, so the stages that remove these keep them; rows that repeat a
document under its own id stay or go together with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import find_leaks
from crashlens.llm.line_dedup import drop_repeated_lines
from crashlens.llm.packing import pack_texts
from crashlens.llm.quality_rules import judge_documents
from crashlens.llm.simhash import near_duplicates
from crashlens.llm.tables import read
from crashlens.llm.tokens import load_model
from crashlens.sources.storage import shared_root

#: A line of at least four words, the shortest that line de-duplication judges.
FOUR_WORDS = r"(?:[^\x20\x09-\x0D]+[\x20\x09\x0B-\x0D]+){3}[^\x20\x09-\x0D]"


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with a new text and, if there is one, its n_chars."""
    new = {"text": F.col(text)} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in columns else {})
    return docs.withColumns(new).select(columns)


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that are no prose, and documents that fail the rules."""
    return _with_text(judge_documents(docs).where("kept"), "clean_text", docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated lines, and documents that had nothing else to say:
    those with no line of four words left."""
    left = drop_repeated_lines(docs)
    return _with_text(left.where((F.col("n_dropped") == 0) | F.col("text").rlike(FOUR_WORDS)), "text", docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that give away a benchmark item."""
    leaks = find_leaks(docs, read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_texts(docs, load_model())


STAGES = [
    ("quality rules", keep_prose),
    ("line de-duplication", drop_lines_seen_before),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Their results stay in
    a new folder under the shared checkpoint folder, one sub-folder each."""
    out = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
