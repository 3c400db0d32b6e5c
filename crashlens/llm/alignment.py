"""Aligning the tokens of two tokenizers, and counting which ids meet.

Both tokenizers cut the same bytes. Where tokens of both end, the text falls
into groups; within a group every two tokens whose bytes overlap are linked.
How often two ids are linked in the whole corpus tells how well they match:
the basis for carrying embeddings from one vocabulary to another.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import discard, read, written
from crashlens.llm.tokens import byte_values, encoder, load_model

#: Pairs of ids whose counts every worker holds (17 bytes each): the most frequent ones.
FREQUENT_PAIRS = 1 << 19
#: Links counted at once by a worker.
LINKS_AT_ONCE = 1 << 21


@cache
def token_bytes(model: str | bytes) -> list[bytes]:
    """The bytes that each id of a byte-level or sentencepiece model stands for."""
    if isinstance(model, str):
        byte, vocab = byte_values(), json.loads(model)["model"]["vocab"]
        out = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            out[i] = bytes(byte[c] for c in token)
        return out
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(pieces.id_to_piece, range(len(pieces))))]


class Spelling:
    """The bytes of all tokens of a vocabulary in one array, to spell out many ids at once."""

    def __init__(self, known: list[bytes]) -> None:
        self.lengths = np.fromiter(map(len, known), np.int64, len(known))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(known), np.uint8)

    def ends(self, ids: np.ndarray, whole: np.ndarray) -> np.ndarray | None:
        """Where each token ends in the bytes ``whole``; None if the tokens don't spell them."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends) or ends[-1] != len(whole):
            return None
        at = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(len(whole))
        return ends if np.array_equal(self.letters[at], whole) else None


@cache
def decimals(n: int) -> np.ndarray:
    """The numbers below ``n`` in decimal letters, each in the first seven of eight bytes."""
    return np.array([str(i).encode() for i in range(n)], dtype="S8").view("<u8")


def align(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, size: int) -> tuple[int, bytes, np.ndarray]:
    """The number of groups of two token lists, the groups written as
    ``a1,a2|b1;a3|b2``, and the id pairs of all links, as a * ``size`` + b."""
    ends = np.zeros((2, a_ends[-1]), dtype=bool)
    ends[0, a_ends - 1] = ends[1, b_ends - 1] = True
    # Two tokens that overlap do so in one stretch, which ends where either of them does.
    a_done, b_done = ends[:, ends[0] | ends[1]]
    a_at, b_at = np.cumsum(a_done), np.cumsum(b_done)  # tokens that have ended by then
    links = a[a_at - a_done].astype(np.int64) * size + b[b_at - b_done]
    both = a_done & b_done
    k, m = a_at[both], b_at[both]  # where the groups end in either list
    n_a, n_b = np.diff(k, prepend=0), np.diff(m, prepend=0)
    # A group's first tokens are written after those of both kinds in earlier groups, then its second ones.
    a_place, b_place = np.arange(len(a)) + np.repeat(m - n_b, n_a), np.arange(len(b)) + np.repeat(k, n_b)
    written_as = np.empty(len(a) + len(b), dtype="<u8")
    known = decimals(1 << int(max(a.max(), b.max())).bit_length())
    written_as[a_place], written_as[b_place] = known[a], known[b]
    mark = written_as.view(np.uint8)[7::8]
    mark[:] = ord(",")
    mark[a_place[k - 1]], mark[b_place[m - 1]] = ord("|"), ord(";")
    return len(k), written_as.tobytes().translate(None, b"\0")[:-1], links


def _packed(pairs: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(pairs.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.int64)


def _aligned(docs: DataFrame, a_model: str | bytes, b_model: str | bytes) -> DataFrame:
    """Every row of ``docs`` (key, text) with a number of its own, its counts,
    the digest of its groups and its links, as packed numbers of id pairs."""
    size = len(token_bytes(b_model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [(m, encoder(m, plain=True).encode) for m in (a_model, b_model)]
        spellings = [Spelling(token_bytes(m)) for m, _ in models]
        row = TaskContext.get().partitionId() << 33
        for b in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            texts, out = [t.as_py() or "" for t in b.column(1)], []
            # Sentencepiece puts a blank before the text by itself.
            encoded = [encode([t if isinstance(m, bytes) else f" {t}" for t in texts]) for m, encode in models]
            for text, *ids in zip(texts, *encoded):
                whole = np.frombuffer(f" {text}".encode(), np.uint8)
                ends = [s.ends(i, whole) for s, i in zip(spellings, ids)] if text else [None]
                if any(e is None for e in ends):
                    out.append((row, 0, 0, 0, 0, "", _packed(np.empty(0, np.int64))))
                else:
                    n, groups, links = align(ids[0], ends[0], ids[1], ends[1], size)
                    out.append((row, len(ids[0]), len(ids[1]), n, len(links), hashlib.sha256(groups).hexdigest(), _packed(links)))
                row += 1
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.string()), pa.array(columns[6], pa.binary())],
                ["key", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(rows, f"key {kind}, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of ids is linked, added up as far as memory allows."""
    pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting: list[np.ndarray] = []

    def add_up() -> tuple[np.ndarray, np.ndarray]:
        every, at = np.unique(np.concatenate([pairs, *waiting]), return_inverse=True)
        weights = np.concatenate([counts, np.ones(len(at) - len(counts), np.int64)])
        return every, np.bincount(at, weights, len(every)).astype(np.int64)

    for links in (_unpacked(x.as_py()) for b in batches for x in b.column(0)):
        waiting.append(links)
        if sum(map(len, waiting[-1000:])) > LINKS_AT_ONCE or len(waiting) == 1000:
            pairs, counts = add_up()
            waiting = []
            if len(pairs) > LINKS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
    pairs, counts = add_up()
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def align_tokenizers(docs: DataFrame, a_model: str | bytes, b_model: str | bytes, key: str = "doc_id",
                     text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align the tokens that two tokenizers make of every text, each read
    after one blank and without special tokens.

    Returns one row per row of ``docs`` and one per pair of linked ids.

    The first has ``key``, n_a and n_b (tokens), n_groups, n_links,
    groups_sha256 (of the groups, written as ``a1,a2|b1;a3|b2``), n_best
    (links of a pair that no other pair with the same second id exceeds in the
    corpus) and count_sum (the corpus-wide counts of its links, added up).
    NULL and empty texts, and those that a tokenizer doesn't reproduce byte by
    byte, have no tokens: zeros and an empty digest. Other columns are not
    carried; repeated rows count and return once each.

    The second has a_id, b_id, n (links in the corpus) and best.
    """
    size = len(token_bytes(b_model))
    aligned = written(_aligned(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), a_model, b_model))
    counted = aligned.select("links").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = written(counted.withColumn("b_id", F.col("pair") % size))
    # One row per id of the second vocabulary.
    most = counted.groupBy("b_id").agg(F.max("n").alias("most"))
    pairs = written(counted.join(F.broadcast(most), "b_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    discard(counted)

    # Most links are of few pairs: their counts go to every worker. The others are joined.
    frequent = pairs.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toPandas().sort_values("pair")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for b in batches:
            out = []
            for x in b.column(1):
                links = _unpacked(x.as_py())
                at = np.minimum(np.searchsorted(known, links), len(known) - 1)
                hit = known[at] == links
                out.append((best[at[hit]].sum(), n[at[hit]].sum(), links[~hit]))
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.int64()))],
                ["row", "n_best", "count_sum", "others"])

    weighed = written(aligned.select("row", "links").where("n_links > 0").mapInArrow(weigh, "row long, n_best long, count_sum long, others array<long>"))
    others = weighed.select("row", F.explode("others").alias("pair")).join(pairs, "pair").groupBy("row").agg(
        F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more_sum"))
    zero = F.lit(0).cast("long")
    total = lambda *parts: sum((F.coalesce(F.col(p), zero) for p in parts), zero)
    documents = aligned.join(weighed.drop("others"), "row", "left").join(others, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
        total("n_best", "more_best").alias("n_best"), total("count_sum", "more_sum").alias("count_sum"))
    return documents, pairs.select(F.floor(F.col("pair") / size).alias("a_id"), (F.col("pair") % size).alias("b_id"), "n", "best")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of every document's tokens in a byte-level and a
    sentencepiece vocabulary."""
    return align_tokenizers(read(spark, folder, "documents"), load_model(), load_model(name="piece_bpe_32k.model"))[0]
