"""Packing documents into training sequences that cost about the same.

A sequence's cost grows with its tokens and, through attention, with the
square of each document's length. Documents are placed longest first, each
into the sequence of lowest cost that has room for it, so no step of a
training run waits for a few costly sequences.

Tasks pack what they encode, a few million tokens at a time: nothing is
shuffled, and memory doesn't grow with the corpus.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read
from crashlens.llm.tokens import encoder, load_model

#: The length at which attention costs as much as everything else: six times the width of the model.
EVEN_AT = 12_288


def place(spans: list[tuple[int, int, int]], room: list[int], even_at: float = EVEN_AT) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int, int]]]:
    """Place ``spans`` (document, start, length) into sequences with ``room``
    for so many tokens. Returns the pieces (document, start, length,
    sequence), in the order in which they were placed, and the spans left
    over when all sequences are full.

    The longest span goes first, into the sequence of lowest cost that holds
    it whole. Where none does, it fills the one of lowest cost that has any
    room, and its rest waits for its turn.
    """
    left, cost = np.array(room), np.zeros(len(room))
    waiting = [(-length, doc, start) for doc, start, length in spans]
    heapq.heapify(waiting)
    free, pieces = sum(room), []
    while waiting and free:
        length, doc, start = heapq.heappop(waiting)
        fits = left >= -length
        if not fits.any():
            fits = left > 0
        at = int(np.where(fits, cost, np.inf).argmin())
        taken = min(-length, int(left[at]))
        pieces.append((doc, start, taken, at))
        left[at] -= taken
        cost[at] += taken + taken * taken / even_at
        free -= taken
        if taken < -length:
            heapq.heappush(waiting, (length + taken, doc, start + taken))
    return pieces, [(doc, start, -length) for length, doc, start in waiting]


def pack_evenly(docs: DataFrame, model: str | bytes, length: int = 1024, even_at: float = EVEN_AT, end_id: int = 0,
                at_once: int = 256, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All texts of ``docs`` as pieces of training sequences: ``key``, start
    (the document's ids before it), length, ids (binary: little-endian 32-bit
    integers), doc_tokens, sequence_id and offset (its place in the sequence).

    Every text (NULL: empty) is closed with ``end_id``. Sequences hold
    ``length`` tokens exactly, and ``at_once`` of them are filled side by
    side. What a task has left in the end fills a few shorter ones, whose lengths are powers of two, so nothing is padded.
    Documents longer than ``length`` fill sequences of their own with all but
    their rest. Other documents are cut where no sequence has room for them
    whole. Repeated rows are packed once each; other columns are not carried.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(model).encode, np.array([end_id], dtype="<u4")
        sequence = TaskContext.get().partitionId() << 40
        held: dict[int, tuple[object, np.ndarray]] = {}  # documents with spans that wait
        spans: list[tuple[int, int, int]] = []

        def batch(pieces: list[tuple[int, int, int, int]], first: int) -> pa.RecordBatch:
            filled: dict[int, int] = {}
            rows = []
            for doc, start, n, at in pieces:
                name, ids = held[doc]
                offset = filled.get(at, 0)
                filled[at] = offset + n
                rows.append((name, start, n, ids[start:start + n].tobytes(), len(ids), first + at, offset))
            columns = list(zip(*rows)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))], names)

        names, kind, number, waiting = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"], None, 0, 0
        for b in batches:
            kind = b.schema.field(0).type
            for name, ids in zip(b.column(0).to_pylist(), encode(t.as_py() for t in b.column(1))):
                held[number] = name, np.concatenate([ids, end])
                total = len(ids) + 1
                whole = total // length
                for n in range(0, whole, at_once):
                    some = range(n, min(whole, n + at_once))
                    yield batch([(number, i * length, length, i - n) for i in some], sequence)
                    sequence += len(some)
                if total % length:
                    spans.append((number, whole * length, total % length))
                    waiting += total % length
                else:
                    del held[number]
                number += 1
                if waiting >= at_once * length:
                    pieces, spans = place(spans, [length] * at_once, even_at)
                    yield batch(pieces, sequence)
                    sequence += at_once
                    waiting -= at_once * length
                    held = {doc: held[doc] for doc, _, _ in spans}
        if spans:
            rest = waiting % length
            room = [length] * (waiting // length) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
            yield batch(place(spans, room, even_at)[0], sequence)

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def evenly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, with a checksum
    in place of the ids."""
    return pack_evenly(read(spark, folder, "documents"), load_model()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
