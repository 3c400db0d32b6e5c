"""Finding benchmark items inside training texts.

The items are indexed, the corpus asks: every passage of every document is a
query against a BM25 index over the items' word pairs, evaluated with
block-max WAND. Scores are shares of what an item scores against itself, so
one threshold suits short and long items. What passes it is verified by the
overlap of five-word shingles: for question and answer apart where an item has
both, else for the item as a whole.

The items are dealt into blocks of bounded size and the corpus is read once
for each, so no task ever holds an index that grows with the benchmark. Word
statistics are those of all items, so the blocks don't change what is found.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from math import log
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read

WORD = re.compile(r"\w+")
#: Characters of item text in one index block.
BLOCK_CHARS = 4 << 20
#: Postings that share one maximum.
POSTINGS = 32


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(ws: list[str], size: int) -> set[tuple[str, ...]]:
    """Runs of ``size`` words; a shorter text is one run."""
    return {tuple(ws[i:i + size]) for i in range(max(1, len(ws) - size + 1))} if ws else set()


class Statistics(NamedTuple):
    """Counts over all items: their number, words on average and at most, and
    the items that hold each word pair."""
    items: int
    mean: float
    longest: int
    found: Mapping[tuple[str, str], int]


def statistics(texts: list[list[str]]) -> Statistics:
    return Statistics(len(texts), sum(map(len, texts)) / max(1, len(texts)) or 1, max(map(len, texts), default=0),
                      Counter(pair for t in texts for pair in set(zip(t, t[1:]))))


class Index:
    """BM25 over word pairs of (item id, question, answer) triples. They may
    be part of a larger set of items, whose ``known`` statistics then count."""

    def __init__(self, items: Iterable[tuple[int, str, str]], known: Statistics | None = None, k1: float = 1.2, b: float = 0.75) -> None:
        self.items = sorted(items, key=lambda x: x[0])
        texts = [words(f"{q} {a}") for _, q, a in self.items]
        counts = [Counter(zip(t, t[1:])) for t in texts]
        total, mean, longest, found = known or statistics(texts)
        #: Passages are twice the longest item and overlap by half, so each item fits into one.
        self.step = max(2, longest)
        postings = defaultdict(list)
        for i, (t, c) in enumerate(zip(texts, counts)):
            weight = {p: log(1 + (total - found[p] + 0.5) / (found[p] + 0.5)) * n * (k1 + 1)
                      / (n + k1 * (1 - b + b * len(t) / mean)) for p, n in c.items()}
            whole = sum(weight.values())
            for p, w in weight.items():
                postings[p].append((i, w / whole))
        self.postings = dict(postings)
        self.blocks = {p: [(x[min(j + POSTINGS, len(x)) - 1][0], max(w for _, w in x[j:j + POSTINGS]))
                           for j in range(0, len(x), POSTINGS)] for p, x in postings.items()}
        self.most = {p: max(w for _, w in x) for p, x in self.blocks.items()}

    def search(self, pairs: Iterable[tuple[str, str]], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` against the distinct
        ``pairs``, as (position in items, score).

        Lists advance in item order. The pivot is the first item whose lists
        could reach the threshold by their overall maxima; it is scored only
        if the maxima of its blocks could too, else it is skipped up to the
        end of the nearest block.
        """
        threshold -= 1e-9
        lists = [[self.postings[p][0][0], 0, p] for p in set(pairs) if p in self.postings]
        found = []

        def advance(cursor: list, item: int) -> None:
            entries, at = self.postings[cursor[2]], cursor[1]
            while at < len(entries) and entries[at][0] < item:
                at = min((at // POSTINGS + 1) * POSTINGS, len(entries)) if self.blocks[cursor[2]][at // POSTINGS][0] < item else at + 1
            cursor[1] = at
            cursor[0] = entries[at][0] if at < len(entries) else len(self.items)

        while True:
            lists = sorted((c for c in lists if c[0] < len(self.items)), key=lambda c: c[0])
            bound, pivot = 0.0, None
            for c in lists:
                bound += self.most[c[2]]
                if bound >= threshold:
                    pivot = c[0]
                    break
            if pivot is None:
                return found
            upto = [c for c in lists if c[0] <= pivot]
            for c in upto:
                advance(c, pivot)
            blocks = [self.blocks[c[2]][c[1] // POSTINGS] for c in upto if c[0] < len(self.items)]
            if sum(most for _, most in blocks) >= threshold:
                score = sum(self.postings[c[2]][c[1]][1] for c in upto if c[0] == pivot)
                if score >= threshold:
                    found.append((pivot, score))
                after = pivot + 1
            else:
                after = min([end + 1 for end, _ in blocks] + [c[0] for c in lists if c[0] > pivot] + [len(self.items)])
            for c in upto:
                advance(c, max(after, pivot + 1))

    def leaks(self, text: str, threshold: float, overlap: float, shingle: int) -> dict[int, tuple[float, float, float]]:
        """Item id -> (score, question overlap, answer overlap) of the items
        that a passage of ``text`` gives away."""
        ws = words(text)
        hits = [(i, p) for i, p in enumerate(zip(ws, ws[1:])) if p in self.postings]
        passages = defaultdict(list)
        for i, p in hits:
            passages[i // self.step].append(p)
            if i >= self.step:
                passages[i // self.step - 1].append(p)
        found: dict[int, tuple[float, float, float]] = {}
        for n, pairs in passages.items():
            if sum(self.most[p] for p in set(pairs)) < threshold:
                continue
            for i, score in self.search(pairs, threshold):
                item, question, answer = self.items[i]
                passage = ws[n * self.step:(n + 2) * self.step]
                shares = []
                for part in (words(question), words(answer)):
                    runs = shingles(part, shingle)
                    shares.append(len(runs & shingles(passage, min(shingle, len(part)) or 1)) / len(runs) if runs else 1.0)
                if min(shares) >= overlap:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return found


def _item_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct word pairs of every item, and one row with its number of words."""
    for f in frames:
        rows = []
        for block, question, answer in zip(f["block"], f["question"], f["answer"]):
            ws = words(f"{question} {answer or ''}")
            rows += [(block, None, None, len(ws)), *((block, *pair, None) for pair in set(zip(ws, ws[1:])))]
        yield pd.DataFrame(rows, columns=["block", "first", "second", "n_words"]).astype({"n_words": "Int64"})


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8, shingle: int = 5,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each pair of a document and an item that it gives away: doc_id,
    item_id, score (share of the item's BM25 weight found in one passage),
    question_overlap and answer_overlap (shares of their shingles found
    there, both at least ``overlap``).

    ``items`` has item_id, and question and answer or text. An item without
    an answer is verified whole: question_overlap is that of all its words,
    and answer_overlap is 1. Letter case and punctuation do not count. NULL
    texts match nothing, nor do items of fewer than two words. Repeated rows
    of ``docs`` give repeated pairs.
    """
    parted = {"question", "answer"} <= set(items.columns)
    items = items.select("item_id", *(("question", "answer") if parted else (F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))))
    items = items.where("item_id IS NOT NULL AND question IS NOT NULL")
    size = items.agg(F.sum(F.length("question") + F.coalesce(F.length("answer"), F.lit(0)))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    pairs = items.mapInPandas(_item_pairs, "block long, first string, second string, n_words long")
    total, mean, longest = pairs.where("n_words IS NOT NULL").agg(F.count(F.lit(1)), F.avg("n_words"), F.max("n_words")).first()
    pairs = pairs.where("n_words IS NULL")
    found_in = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"), F.collect_set("block").alias("blocks"))
    spark, found = docs.sparkSession, None
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kinds = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id long, score double, question_overlap double, answer_overlap double"
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    for block in range(blocks):
        known = found_in.where(F.array_contains("blocks", F.lit(block).cast("long"))).select("first", "second", "n").collect()
        index = spark.sparkContext.broadcast(Index(
            ((r.item_id, r.question, r.answer or "") for r in items.where(F.col("block") == block).collect()),
            Statistics(total, mean or 1, longest or 0, {(r.first, r.second): r.n for r in known})))

        def ask(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for b in batches:
                out = [(doc, item, *scores) for doc, t in zip(b.column(0).to_pylist(), b.column(1))
                       for item, scores in index.value.leaks(t.as_py(), threshold, overlap, shingle).items()]
                types = [b.schema.field(0).type, pa.int64(), *[pa.float64()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, types)], names)

        leaks = rows.mapInArrow(ask, kinds)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
