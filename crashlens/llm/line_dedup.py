"""Removing lines that repeat an earlier line of the corpus, word for word or
within a few edited words: one, or one in every ``WORDS_PER_EDIT``.

Repeats within one edit are found by their deletion neighbourhood: a line stands for
itself and for every text that one deleted word leaves. Two lines within one
edit share such a variant, so equal variant hashes bring them together, and
the words are compared before a line is dropped.

A line can only be near another if the two agree on their first or on their
last few words, so only lines that share one of these ends with another line
are expanded into variants.

Long lines may differ in more words. About half of all runs of ``SEED_WORDS``
words that near lines hold are in both, so their ``SEEDS`` smallest hashes have
one in common in over 99 of 100 cases, whatever the length. Each line is first
compared with the first line of each of its variants and seeds, which settles
large groups of near copies; only what is left is compared with all earlier lines that
share a seed in a fitting place. Before any texts are compared, word parities,
which no edit can change by more than two bits, rule out most lines that are
further apart.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from crashlens.llm.tables import discard, read, with_new_columns, written

#: Any odd number: variants are hashed as polynomials in it, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
#: A line may differ from an earlier one in one word of so many (but always in one).
WORDS_PER_EDIT = 16
SEED_WORDS, SEEDS = 5, 8
#: Masks for the first 0 to 8 bytes of a number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
#: What identifies a line of the corpus, in the order of lines. ``version``
#: tells apart different texts under one document id.
PLACE = ["doc_id", "version", "line_no"]


def edits_allowed(n_words: int) -> int:
    return max(1, n_words // WORDS_PER_EDIT)


def find_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a text start and stop, and a 64-bit hash of each."""
    import xxhash

    letters = np.frombuffer(text, np.uint8)
    blank = np.ones(len(text) + 2, bool)
    blank[1:-1] = (letters == 32) | (letters - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, stops = edges[::2], edges[1::2]
    sizes, eights = stops - starts, np.frombuffer(text + bytes(24 - len(text) % 8), "<u8")

    def eight(at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Up to eight bytes from each place as a number."""
        i, shift = at >> 3, (at.astype(np.uint64) & np.uint64(7)) << np.uint64(3)
        both = eights[i] >> shift | eights[i + 1] << np.uint64(1) << np.uint64(63) - shift
        return both & FIRST_BYTES[np.minimum(size, 8)]

    mixed = lambda h: (h ^ h >> np.uint64(32)) * np.uint64(BASE)
    h = mixed((eight(starts, sizes) + sizes.astype(np.uint64) * INVERSE) * np.uint64(BASE))
    long = np.flatnonzero(sizes > 8)
    h[long] = mixed(h[long] ^ eight(starts[long] + 8, sizes[long] - 8))
    for i in np.flatnonzero(sizes > 16).tolist():
        h[i] = xxhash.xxh64_intdigest(text[starts[i]:stops[i]])
    return starts, stops, mixed(h)


class Runs:
    """Hashes of any runs of words, from the hashes of the words."""

    def __init__(self, h: np.ndarray):
        powers = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(len(h), base, dtype=np.uint64)], dtype=np.uint64)
        self.sums, self.scale = np.r_[np.uint64(0), np.cumsum(h * powers(BASE)[:-1], dtype=np.uint64)], powers(INVERSE)

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.scale[start]

    def without(self, word: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """As :meth:`between`, with one word left out."""
        return (self.sums[word] - self.sums[start] + (self.sums[stop] - self.sums[word + 1]) * INVERSE) * self.scale[start]


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def ends(runs: Runs, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first and the last words of lines, and how many each line
    has. The number of words depends on the shorter line of a pair, so a line
    whose neighbours may count differently carries both sizes."""
    half, less = (1 << np.maximum(np.frexp(k)[1] - 2, 0) for k in (n, n - 1))
    stop = start + n
    both = [h for k in (half, less) for h in (runs.between(start, start + k), ~runs.between(stop - k, stop))]
    carried = np.stack([n > 1, n > 1, (n > 1) & (half != less), (n > 1) & (half != less)], axis=1)
    return np.stack(both, axis=1)[carried].view(np.int64), carried.sum(axis=1)


def line_seeds(h: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of the seeds of lines, and how many each line has;
    none if no line that it is near to may differ in two words."""
    runs = np.zeros(max(0, len(h) - SEED_WORDS + 1), dtype=np.uint64)
    for i in range(SEED_WORDS):
        runs = runs * np.uint64(BASE) + h[i:i + len(runs)]
    long = np.flatnonzero(n >= 2 * WORDS_PER_EDIT - 2)
    # The runs of all long lines in order of line, then of hash (but for its last bits).
    many = n[long] - SEED_WORDS + 1
    begins = np.cumsum(many) - many
    at = np.arange(many.sum()) + np.repeat(start[long] - begins, many)
    bits = np.uint64(len(long).bit_length())
    order = np.argsort(np.repeat(np.arange(len(long), dtype=np.uint64), many) << np.uint64(64) - bits | runs[at] >> bits)
    # One more than needed, to see whether the last is repeated.
    places = at[order[begins[:, None] + np.arange(SEEDS + 1)]] if len(long) else np.zeros((0, SEEDS + 1), np.int64)
    least, sizes = runs[places], np.zeros(len(n), np.int64)
    sizes[long] = SEEDS
    taken = np.ones((len(long), SEEDS), bool)
    for i in np.flatnonzero((least[:, 1:] == least[:, :-1]).any(axis=1)).tolist():
        a, k = start[long[i]], n[long[i]]
        once, at = np.unique(runs[a:a + k - SEED_WORDS + 1], return_index=True)
        sizes[long[i]] = few = min(SEEDS, len(once))
        least[i, :few], places[i, :few], taken[i, few:] = once[:few], at[:few] + a, False
    return least[:, :SEEDS][taken].view(np.int64), (places[:, :SEEDS] - start[long, None])[taken], sizes


def seeds(ws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The :func:`line_seeds` of one line."""
    return line_seeds(find_words(b" ".join(ws))[2], np.array([0]), np.array([len(ws)]))[:2]


def line_parities(h: np.ndarray, n: np.ndarray) -> np.ndarray:
    """128 bits in two numbers for each line: whether the words that fall to each bit are
    odd in number. An inserted or deleted word turns one bit, a changed word up to two."""
    falls = np.repeat(np.arange(len(n)) * 128, n) + (h & np.uint64(127)).astype(np.int64)
    odd = np.bincount(falls, minlength=128 * len(n)).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(-1, 2)


def parities(ws: list[bytes]) -> np.ndarray:
    """The :func:`line_parities` of one line."""
    return line_parities(find_words(b" ".join(ws))[2], np.array([len(ws)]))[0]


def _line_records(docs: DataFrame, min_words: int, min_near_words: int) -> DataFrame:
    """Every line of at least ``min_words`` words as its place, a 128-bit hash
    of its words, and its ends and seeds if it is long enough for near repeats
    or one word shorter."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        digest = xxhash.xxh3_128_digest
        # A few documents at a time: their words take far more memory as numbers.
        for b in (b.slice(i, 100) for b in batches for i in range(0, b.num_rows, 100)):
            texts = b.column(1).to_pylist()
            text = b"\n".join(texts)
            starts, stops, h = find_words(text)
            letters = np.frombuffer(text, np.uint8)
            begins = np.r_[0, np.flatnonzero(letters == 10) + 1]
            first = np.searchsorted(starts, begins)
            n = np.diff(np.r_[first, len(starts)])
            lines = np.array([t.count(b"\n") + 1 for t in texts])
            doc = np.repeat(np.arange(len(texts)), lines)
            line_no = np.arange(len(doc)) - np.repeat(np.cumsum(lines) - lines, lines)
            chosen = np.flatnonzero(n >= max(1, min_words))
            first, n, doc, line_no = first[chosen], n[chosen], doc[chosen], line_no[chosen]
            # Words are mostly one blank apart; then the line is hashed as it stands.
            odd = np.r_[0, np.cumsum((starts[1:] - stops[:-1] != 1) | (letters[stops[:-1]] != 32))]
            plain = odd[first + n - 1] == odd[first] if len(first) else first
            hashes = np.frombuffer(b"".join([digest(text[i:j] if p else b" ".join(text[i:j].split())) for i, j, p in
                                             zip(starts[first].tolist(), stops[first + n - 1].tolist(), plain.tolist())]), np.int64)
            ended, sizes = ends(Runs(h), first, np.where(n >= min_near_words - 1, n, 0))
            sown, _, sown_sizes = line_seeds(h, first, n)
            versions = np.array([zlib.crc32(t) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays([
                b.column(0).take(pa.array(doc)), pa.array(versions[doc]), pa.array(line_no.astype(np.int32)),
                pa.array(hashes[::2]), pa.array(hashes[1::2]), lists(ended, sizes), lists(sown, sown_sizes)], [*PLACE, "h1", "h2", "ends", "seeds"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(split, f"doc_id {kind}, version long, line_no int, h1 long, h2 long, ends array<long>, seeds array<long>")


@F.pandas_udf(BinaryType())
def pack(texts: pd.Series) -> pd.Series:
    """The bytes of texts compressed for a shuffle."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda t: None if t is None else compress(t))


def unpack(packed: pd.Series) -> Iterator[list[bytes] | None]:
    """The lines of packed texts."""
    import zstandard

    decompress = zstandard.ZstdDecompressor().decompress
    return (None if p is None else decompress(p).split(b"\n") for p in packed)


def hashed_lines(lines: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all lines, and each line's first word and number of words."""
    n = np.array([t.count(" ") + 1 for t in lines])
    return find_words("\n".join(lines).encode())[2], np.cumsum(n) - n, n


def variants(lines: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of lines as they stand and without their 1st, 2nd, ... word, with
    the line's place in ``lines`` and the number of the word (0: none)."""
    h, start, n = hashed_lines(lines)
    runs, line = Runs(h), np.repeat(np.arange(len(n)), n)
    word = np.arange(len(h))
    made = np.r_[runs.between(start, start + n), runs.without(word, start[line], (start + n)[line])]
    return made.view(np.int64), np.r_[np.arange(len(n)), line], np.r_[np.zeros(len(n), np.int64), word - start[line] + 1].astype(np.int32)


def within_one_word(a: str, b: str) -> bool:
    """Whether one inserted, deleted or changed word at most separates two lines."""
    x, y = a.split(" "), b.split(" ")
    if abs(len(x) - len(y)) > 1:
        return False
    same = next((i for i, (v, w) in enumerate(zip(x, y)) if v != w), min(len(x), len(y)))
    return x[same + 1:] == y[same + 1:] or x[same + 1:] == y[same:] or x[same:] == y[same + 1:]


def near(earlier: str, line: str) -> bool:
    """Whether no more edited words separate ``line`` from an earlier one than its length allows."""
    if within_one_word(earlier, line):
        return True
    x, y = earlier.split(" "), line.split(" ")
    n, m, most = len(x), len(y), edits_allowed(len(y))
    if most == 1 or abs(n - m) > most or max((Counter(x) - Counter(y)).total(), (Counter(y) - Counter(x)).total()) > most:
        return False
    # How far into x so many edits reach, for each distance between the places in y and x.
    reach, none = {0: 0}, -n - m
    for edits in range(most + 1):
        for d, i in reach.items():
            while i < n and i + d < m and x[i] == y[i + d]:
                i += 1
            reach[d] = i
        if reach.get(m - n, none) >= n:
            return True
        further = {d: min(n, m - d, max(reach.get(d, none) + 1, reach.get(d - 1, none), reach.get(d + 1, none) + 1))
                   for d in range(-edits - 1, edits + 2)}
        reach = {d: i for d, i in further.items() if i >= max(0, -d)}
    return False


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The lines at ``places``, with what else is known of them there and an
    id that rises in their order."""
    # Stored first, so that the shuffles behind the places are gone before the documents are dealt out.
    wanted = written(places.groupBy("doc_id", "version").agg(F.collect_list("line_no").alias("wanted"), F.collect_list("by_end").alias("by_end")))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = [(doc, version, n, by_end, b" ".join(lines[n].split()).decode()) for doc, version, lines, wanted, flags in
                    zip(f["doc_id"], f["version"], unpack(f["packed"]), f["wanted"], f["by_end"]) for n, by_end in zip(wanted, flags)]
            yield pd.DataFrame(rows, columns=[*PLACE, "by_end", "line"])

    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.version") == F.col("w.version"))
    found = docs.alias("d").join(wanted.alias("w"), same).select("d.doc_id", "d.version", "packed", "wanted", "by_end")
    lines = found.mapInPandas(pick, f"doc_id {kind}, version long, line_no int, by_end boolean, line string").dropDuplicates(PLACE)
    ordered = written(lines.orderBy(*PLACE).withColumn("id", F.monotonically_increasing_id()))
    discard(wanted)
    return ordered


def _near_pairs(pairs: DataFrame, lines: DataFrame, min_near_words: int) -> DataFrame:
    """The ids of lines that are near the ``earlier`` line of one of their pairs."""
    alike = F.pandas_udf(lambda a, b: pd.Series([y.count(" ") >= min_near_words - 1 and near(x, y) for x, y in zip(a, b)], dtype=bool), "boolean")
    earlier = lines.select(F.col("id").alias("earlier"), F.col("line").alias("earlier_line"))
    return written(pairs.join(lines.select("id", "line"), "id").join(earlier, "earlier").where(alike("earlier_line", "line")).select("id").distinct())


def _near_lines(lines: DataFrame, variant_pairs: DataFrame, min_near_words: int) -> DataFrame:
    """The ids of lines that are near the earlier line of one of the
    ``variant_pairs``, or that differ from another earlier line in no more
    words than their length allows."""
    def sow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for i in range(0, len(f), 256):
                h, start, n = hashed_lines(f["line"].iloc[i:i + 256])
                seed, before, sizes = line_seeds(h, start, n)
                bits = np.repeat(line_parities(h, n), sizes, axis=0)
                yield pd.DataFrame({
                    "id": np.repeat(f["id"].iloc[i:i + 256].to_numpy(), sizes), "seed": seed, "before": before,
                    "n": np.repeat(n, sizes), "bits1": bits[:, 0], "bits2": bits[:, 1]})

    sown = lines.select("id", "line").mapInPandas(sow, "id long, seed long, before int, n int, bits1 long, bits2 long")
    sown = written(sown.withColumn("after", F.col("n") - F.col("before")))
    whole = F.struct("id", "before", "after", "bits1", "bits2")
    first = written(sown.groupBy("seed").agg(F.min(whole).alias("e"), F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    # Words that one line has more of before or after the seed are edits.
    fits = F.expr(f"""e.id < id AND abs(e.before - before) + abs(e.after - after) <= greatest(1, n div {WORDS_PER_EDIT})
        AND bit_count(e.bits1 ^ bits1) + bit_count(e.bits2 ^ bits2) <= 2 * greatest(1, n div {WORDS_PER_EDIT})""")
    pairs = lambda some, others: some.join(others, "seed").where(fits).select("id", F.col("e.id").alias("earlier"))
    near_first = _near_pairs(variant_pairs.union(pairs(sown, first)).distinct(), lines, min_near_words)
    left = written(sown.join(near_first, "id", "left_anti").join(first.select("seed"), "seed", "left_semi"))
    every = sown.select("seed", whole.alias("e"))
    near_any = _near_pairs(pairs(left, every).distinct(), lines, min_near_words)
    discard(sown, first, left)
    return near_first.union(near_any)


def _near_repeats(distinct: DataFrame, docs: DataFrame, min_near_words: int) -> DataFrame:
    """The places of distinct lines that are near an earlier line."""
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with the hash of the row before or after them. The first and last
        rows of a batch, whose neighbours may be elsewhere, always stay."""
        for b in batches:
            h = b.column(0).to_numpy()
            same = np.r_[True, h[1:] == h[:-1], True]
            yield b.filter(pa.array((same[1:] | same[:-1])[:len(h)]))

    def sharing(column: str) -> DataFrame:
        """The places of lines that have a hash in ``column`` in common with
        another one, and a few more. In order of hash and place, so that many
        lines with one hash are still dealt to several tasks."""
        hashes = distinct.select(F.explode(column).alias("hash"), *PLACE)
        shared = hashes.repartitionByRange("hash", *PLACE).sortWithinPartitions("hash").mapInArrow(neighbours, hashes.schema)
        return shared.select(*PLACE, F.lit(column == "ends").alias("by_end"))

    lines = _lines_at(docs, sharing("ends").union(sharing("seeds")).groupBy(*PLACE).agg(F.max("by_end").alias("by_end")))

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for i in range(0, len(f), 256):  # a few lines at a time: long ones have many variants
                made, line, deleted = variants(f["line"].iloc[i:i + 256])
                yield pd.DataFrame({"id": f["id"].iloc[i:i + 256].to_numpy()[line], "variant": made, "deleted": deleted})

    made = lines.where("by_end").select("id", "line").mapInPandas(expand, "id long, variant long, deleted int")
    # Lines that lose the same word place to the same variant differ in that word;
    # a line that is itself the variant lacks a word the others have.
    # The summaries are stored, so that the joins deal both sides anew and can split a crowded variant.
    by_variant = written(made.groupBy("variant").agg(
        F.min(F.when(F.col("deleted") == 0, F.col("id"))).alias("shorter"), F.min("id").alias("longer"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = written(made.join(by_variant, "variant"))
    by_place = written(met.groupBy("variant", "deleted").agg(F.min("id").alias("changed")))
    pairs = met.join(by_place, ["variant", "deleted"]).select("id", F.explode(F.array(
        "changed", "shorter", F.when(F.col("deleted") == 0, F.col("longer")))).alias("earlier")).where("earlier < id")
    repeats = written(lines.join(_near_lines(lines, pairs, min_near_words), "id", "left_semi").select(*PLACE))
    discard(by_variant, met, by_place, lines)
    return repeats


def drop_repeated_lines(docs: DataFrame, min_words: int = 4, min_near_words: int = 10, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``docs`` with ``text`` lacking every line that an earlier line of the
    corpus repeats, and n_dropped, the number of lines removed (long).

    Lines come in the order of ``key``, then of their place in the text.
    White space within a line does not count. Lines under ``min_words`` words
    always stay; from ``min_near_words`` words on, a line also goes if one
    inserted, deleted or changed word separates it from an earlier one, or up
    to one for every ``WORDS_PER_EDIT`` of its words, whether or not that one
    stays. NULL text stays NULL; a text may end up
    empty. Rows repeated exactly count as one document and stay alike. NULL
    keys come first. Other columns are kept; n_dropped is replaced.
    """
    version = F.crc32(F.col(text).cast("binary"))
    min_near_words = max(4, min_near_words)
    records = _line_records(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), min(min_words, min_near_words - 1), min_near_words)
    first = F.min(F.struct(*PLACE, "ends", "seeds")).alias("first")
    distinct = written(records.groupBy("h1", "h2").agg(first).select("first.*"))
    packed = docs.select(F.col(key).alias("doc_id"), version.alias("version"), pack(F.col(text).cast("binary")).alias("packed"))
    at = F.struct(*PLACE)
    repeats = _near_repeats(distinct, packed, min_near_words).select(at.alias("at"))
    kept = distinct.select(at.alias("at")).join(repeats, "at", "left_anti")
    by_document = kept.groupBy("at.doc_id", "at.version").agg(F.collect_list("at.line_no").alias("kept"))

    @F.pandas_udf("text string, n_dropped long")
    def rebuild(packed: pd.Series, kept: pd.Series) -> pd.DataFrame:
        out = []
        for lines, k in zip(unpack(packed), kept):
            if lines is None:
                out.append((None, 0))
                continue
            stay = set() if k is None else set(k.tolist())
            left = [line for i, line in enumerate(lines) if i in stay or len(line.split(None, min_words)) < min_words]
            out.append((b"\n".join(left).decode(), len(lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_dropped"])

    others = [F.lit(None).cast("string").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*others).alias("row"), F.col(key).alias("_id"), version.alias("_version"), pack(F.col(text).cast("binary")).alias("_packed"))
    joined = rows.join(by_document, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_version") == F.col("version")), "left")
    rebuilt = joined.select("row", rebuild("_packed", "kept").alias("new"))
    return with_new_columns(rebuilt, docs.columns, {text: F.col("new.text"), "n_dropped": F.col("new.n_dropped")})


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated lines."""
    return drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
