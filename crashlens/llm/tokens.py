"""Counting tokens: Arrow functions encode batches of texts, balanced by size,
and return lengths only."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read

#: Texts are encoded in batches of about this many characters; longer texts are cut.
BATCH_CHARS = 1 << 20
#: How byte-level tokenizers cut text before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank after something else than white space: no token of a byte-level tokenizer holds both.
SAFE_CUT = re.compile(r"(?<=\S) ")


def byte_values() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes: printable
    ones as themselves, the others as the letters from U+0100 on."""
    printable = {chr(b): b for b in (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))}
    return printable | {chr(0x100 + n): b for n, b in enumerate(sorted(set(range(256)).difference(printable.values())))}


def merges_bytes(definition: dict) -> bool:
    """Whether a tokenizers definition is a plain byte-level one whose ids
    follow the order of its merges."""
    model, splitter = definition["model"], definition["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
        return False
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    return made == sorted(made) and not (
        definition["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in definition["added_tokens"])
        or any(model.get(option) for option in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))


class Encoder:
    """Encodes texts with a tokenizers definition (JSON text) or a
    sentencepiece model (bytes). ``plain`` reads the strings of special
    tokens as ordinary text.

    Plain byte-level definitions are run by tiktoken, which gives the same
    ids in a quarter of the time. Only their texts can be cut.
    """

    def __init__(self, model: str | bytes, plain: bool = False) -> None:
        self.cuts = False
        if isinstance(model, bytes):
            import sentencepiece

            self._encode = partial(sentencepiece.SentencePieceProcessor(model_proto=model).encode, num_threads=1)
            return
        definition = json.loads(model)
        if merges_bytes(definition):
            import tiktoken

            special, byte = {t["content"]: t["id"] for t in definition["added_tokens"]}, byte_values()
            ranks = {bytes(map(byte.__getitem__, t)): i for t, i in definition["model"]["vocab"].items() if t not in special}
            pairs = tiktoken.Encoding("byte pairs", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)
            self.cuts = True
            allowed = set() if plain else "all"
            self._encode = lambda texts: (pairs.encode_to_numpy(t, allowed_special=allowed, disallowed_special=()) for t in texts)
            return
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for every core
        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = plain
        self._encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while self.cuts and len(text) - start > BATCH_CHARS and (cut := SAFE_CUT.search(text, start + BATCH_CHARS)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """All ids of each text, as little-endian 32-bit integers."""
        parts: list[str] = []
        ends: list[int] = []  # where the texts of the batch end in parts
        size = 0

        def flush() -> Iterator[np.ndarray]:
            ids = (np.asarray(i, dtype="<u4") for i in self._encode(parts))
            for start, end in zip([0, *ends], ends):
                yield next(ids) if end - start == 1 else np.concatenate(list(islice(ids, end - start)))

        for text in texts:
            for part in self._parts(text):
                parts.append(part)
                size += len(part)
            ends.append(len(parts))
            if size >= BATCH_CHARS:
                yield from flush()
                parts, ends, size = [], [], 0
        yield from flush()


@cache
def encoder(model: str | bytes, plain: bool = False) -> Encoder:
    """One encoder per worker process and model."""
    return Encoder(model, plain)


def load_model(path: str | None = None, name: str = "byte_bpe_50k.json") -> str | bytes:
    """The tokenizer at ``path``: JSON text of a tokenizers file, or the
    bytes of a sentencepiece ``.model``. It is read once, by the driver, and
    travels to the workers with the function that uses it. By default the
    file ``name`` in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as f:
        data = f.read()
    return data if path.endswith(".model") else data.decode()


def count_tokens(docs: DataFrame, model: str | bytes, limit: int = 512, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens). NULL text counts as empty; other columns
    are not carried."""
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model).encode
        for b in batches:
            n = list(map(len, encode(t.as_py() for t in b.column(1))))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(n, pa.int64())], ["key", "n_bytes", "n_tokens"])

    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), body.alias("text"), F.octet_length(body).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(lengths, f"key {rows.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(read(spark, folder, "documents"), load_model())
