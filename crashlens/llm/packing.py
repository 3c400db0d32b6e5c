"""Packing documents into training sequences by vector best-fit.

A sequence has several capacities (tokens, documents, attention cost). Pieces
are placed largest first, each into the open sequence that it fits best under
every capacity. Placement runs independently in groups of about
``GROUP_ROWS`` pieces: a group loses less than one sequence to its last,
part-filled one, and no task ever holds more than its group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read
from crashlens.llm.tokens import encoder, load_model

GROUP_ROWS = 2048


def place(sizes: np.ndarray, weights: np.ndarray, score: str = "norm") -> np.ndarray:
    """The bin of each item. ``sizes`` holds one row per item, as shares of
    the bins' capacities. Items are placed in the order of their weighted
    size, largest first; among the open bins with room in every dimension,
    ``norm`` takes the one whose remaining room has the least weighted norm,
    ``dot`` the one whose room has the greatest weighted dot product with
    the item. Without such a bin a new one opens.
    """
    n = len(sizes)
    bins = np.full(n, -1, dtype=np.int64)
    # What fills a dimension on its own shares its bin with nothing.
    full = (sizes >= 1).any(axis=1)
    bins[full] = np.arange(full.sum())
    rest = np.flatnonzero(~full)
    rest = rest[np.argsort(-(sizes[rest] @ weights), kind="stable")]
    room = np.ones((len(rest), sizes.shape[1]))
    opened = 0
    for i in rest:
        left = room[:opened] - sizes[i]
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits) == 0:
            b = opened
            opened += 1
        elif score == "norm":
            b = fits[np.argmin((left[fits] ** 2) @ weights)]
        else:
            b = fits[np.argmax(room[fits] @ (weights * sizes[i]))]
        room[b] -= sizes[i]
        bins[i] = full.sum() + b
    return bins


def pack(items: DataFrame, key: list[str], capacities: Mapping[str, float], groups: int,
         weights: Mapping[str, float] | None = None, score: str = "norm") -> DataFrame:
    """``items`` with sequence_id (long) and offset (long: what the first
    resource adds up to before the item in its sequence).

    ``capacities`` maps each resource, a numeric column, to the most that a
    sequence may hold of it; NULL counts as 0. ``key`` names columns that
    tell items apart; they deal the items into ``groups``. An item above a
    capacity raises an error, since no sequence can hold it. Equal items are
    placed in key order, so a repeated task gives the same result. Columns
    named sequence_id or offset are replaced.
    """
    names = list(capacities)
    most = np.array([capacities[c] for c in names], dtype=float)
    share = np.array([(weights or {}).get(c, 1.0) for c in names], dtype=float)

    def place_group(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([names[0], *key], ascending=False, kind="stable").reset_index(drop=True)
        sizes = rows[names].fillna(0).to_numpy(dtype=float) / most
        if (sizes > 1).any():
            raise ValueError(f"an item exceeds the capacity of a sequence: {rows[(sizes > 1).any(axis=1)].iloc[0].to_dict()}")
        rows["sequence_id"] = place(sizes, share, score) + group[0] * 2**40
        first = rows[names[0]].fillna(0)
        rows["offset"] = (first.groupby(rows["sequence_id"]).cumsum() - first).astype("int64")
        return rows

    items = items.drop("sequence_id", "offset")
    group = F.pmod(F.xxhash64(*key), F.lit(max(1, groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return items.groupBy(group).applyInPandas(place_group, f"{schema}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, model: str | bytes, length: int, end_id: int = 0, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode every text (NULL: empty), close it with ``end_id`` and cut it
    into pieces of at most ``length`` ids: doc_id, piece (from 0), start,
    length and ids_crc32 (of the ids as little-endian 32-bit integers). Only
    longer documents are cut, and their first piece takes the remainder, so
    all others fill a sequence."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(model).encode, np.array([end_id], dtype="<u4")
        for b in batches:
            rows = []
            for doc, ids in zip(b.column(0).to_pylist(), encode(t.as_py() for t in b.column(1))):
                ids = np.concatenate([ids, end])
                total = len(ids)
                cuts = [0, *range(total % length or length, total, length), total]
                rows += [(doc, n, s, e - s, zlib.crc32(ids[s:e])) for n, (s, e) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, (
                b.schema.field(0), *(pa.field(n, pa.int32() if n == "piece" else pa.int64()) for n in names[1:])))], names)

    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_texts(docs: DataFrame, model: str | bytes, length: int = 2048, max_documents: int | None = None,
               max_attention: int | None = None) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into as few sequences as
    best-fit finds: the pieces of :func:`token_pieces` with sequence_id and
    offset.

    A sequence holds at most ``length`` tokens, ``max_documents`` pieces and
    an attention cost of ``max_attention``, the sum of squared piece
    lengths. Left out, the last two are what ``length`` tokens can need at
    most, so they cost no sequence. Repeated rows are packed once each.
    """
    pieces = token_pieces(docs, model, length).withColumns({
        "documents": F.lit(1), "attention": F.col("length") * F.col("length")})
    capacities = {"length": length, "documents": max_documents or length, "attention": max_attention or length * length}
    groups = -(-docs.count() // GROUP_ROWS)
    packed = pack(pieces, ["doc_id", "piece"], capacities, groups, {"length": 1.0, "documents": 0.01, "attention": 0.01})
    return packed.drop("documents", "attention")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_texts(read(spark, folder, "documents"), load_model())
