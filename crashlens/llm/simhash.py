"""Near-duplicate documents by SimHash.

Fingerprints that differ in few bits are found by a grid range-join. A
fingerprint is embedded as the bit counts of its 2-bit segments. Each
differing bit changes one count by one, so the Manhattan distance of two
embeddings never exceeds the bit distance. Every fingerprint visits the grid
cells within half the allowed distance; two fingerprints within it meet in at
least one cell, and there the bit distance is checked exactly.

Large groups of near copies crowd a few cells. Crowded cells form no pairs:
their fingerprints are linked through the bit patterns halfway between them,
which finds the same links with work in proportion to the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import read, written
from crashlens.operators.graph import components
from crashlens.sources.storage import shared_root

#: Cells with more fingerprints than this are linked without forming pairs.
PAIRED_CELL = 32
#: The lower bit of every 2-bit segment.
LOWER_BITS = 0x5555555555555555


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of ``text`` (A-Z lower-cased,
    repeats counted, hashed with XXH64 and seed 42): a bit is 1 if set in
    more than half of the hashes. Fewer words than ``shingle`` form one
    shingle; no words give 0."""
    import xxhash

    ws = text.encode().lower().split()
    if not ws:
        return 0
    shingles = zip(*(ws[i:] for i in range(min(shingle, len(ws)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and fingerprint (long, the 64 bits) of every row; NULL text
    counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([simhash(t.as_py(), shingle) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def segment_counts(fingerprint: Column) -> Column:
    """The bit count (0 to 2) of every 2-bit segment, kept in its place."""
    low = fingerprint.bitwiseAND(LOWER_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(LOWER_BITS)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def cells_nearby(counts: Column) -> Column:
    """``counts`` and every cell that differs by one in one segment."""
    out = [counts]
    for j in range(0, 64, 2):
        one, two, both = (F.lit(_signed(m << j)) for m in (1, 2, 3))
        out.append(F.when(counts.bitwiseAND(two) == 0, counts.bitwiseXOR(one)))  # 0 and 1 change places
        out.append(F.when(counts.bitwiseAND(both) != 0, counts.bitwiseXOR(both)))  # 1 and 2 change places
    return F.array_compact(F.array(*out))


def patterns_nearby(fingerprint: Column) -> Column:
    """``fingerprint`` and every pattern that differs from it in one bit."""
    return F.array(fingerprint, *(fingerprint.bitwiseXOR(_signed(1 << j)) for j in range(64)))


def _spread(df: DataFrame, column: str, nearby, steps: int) -> DataFrame:
    """One row for each distinct value within ``steps`` steps of ``column``."""
    for _ in range(steps):
        df = df.withColumn(column, F.explode(nearby(F.col(column))))
    return df.distinct() if steps > 1 else df


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between the distinct values of column fingerprint that differ in
    at most ``max_bits`` bits (an even number), as rows (fingerprint, hub):
    those with a common hub are connected."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides of a pair go half the way")
    steps = max_bits // 2
    cells = _spread(prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("cell")),
                    "cell", cells_nearby, steps)
    met = cells.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("cell"))).where("members > 1").checkpoint()
    few = met.where(F.col("members") <= PAIRED_CELL)
    pairs = few.alias("a").join(few.alias("b"), (F.col("a.cell") == F.col("b.cell"))
                                & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                                & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits))
    paired = pairs.select(F.explode(F.array("a.fingerprint", "b.fingerprint")).alias("fingerprint"),
                          F.col("b.fingerprint").alias("hub"))
    crowded = met.where(F.col("members") > PAIRED_CELL).select("fingerprint").distinct()
    halfway = _spread(crowded.withColumn("hub", F.col("fingerprint")), "hub", patterns_nearby, steps)
    return paired.unionByName(halfway)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that links of at most ``max_bits``
    differing bits lead to, its own included.

    NULL and blank texts have fingerprint 0 and are linked like others. Rows
    without an id help to link others and get the smallest id of their
    group, or NULL if there is none.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, key, text).checkpoint()
    # Stored, so that the joins below deal both sides anew and can split a crowded fingerprint.
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    grouped = components(links(distinct, max_bits), "fingerprint", "hub")
    smallest = grouped.join(distinct, "fingerprint").groupBy("component").agg(F.min("first_id").alias("group_id"))
    return (
        prints.join(distinct, "fingerprint")
        .join(grouped.join(smallest, "component").select("fingerprint", "group_id"), "fingerprint", "left")
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                F.coalesce("group_id", "first_id").alias("component_id"))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, folder, "documents"))
