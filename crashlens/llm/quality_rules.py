"""Line-first cleaning: judge each line, drop the lines that fail, then
reject documents that lost too much text.

Everything is one projection of built-in functions over the row, so documents
are never shuffled and a failed task only repeats its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import SPACE, let, read, with_new_columns, words

#: Marks that end a sentence or introduce what follows: Latin, Greek, Armenian,
#: Arabic, Syriac, Indic, Tibetan, Burmese, Ethiopic, Khmer, Mongolian, Chinese and Japanese.
MARKS = ".!?…:;‼‽⁇⁈⁉\u037e։؛؞؟۔܀܁܂।॥෴།༎၊။።፧፨។៕᠃᠉。．！？：；｡"
#: A sentence end: any marks after any character, then closing quotes or brackets, then footnote marks.
SENTENCE_END = rf"""(?:\S[\s\u00a0\u202f]?[{MARKS}]|[0-9]\))[\s\u00a0\u202f]?["'”’“‘»«›)\]」』）】》〉]*(?:\[[0-9a-z]{{1,3}}\])*$"""
#: A mark repeated for effect. Dots may form an ellipsis.
REPEATED_MARK = r"([!?！？])\1+|\.{5,}"
#: Separators between the entries of menus and link lists.
SEPARATORS = "|•·›»"
#: Characters that count as symbols rather than text.
SYMBOLS = "#*$%&|<>"
#: Symbols that are part of a price, a percentage, a number or a name such as R&D.
PLAIN_SYMBOLS = r"[$#](?=[0-9])|(?<=[0-9])[ \u00a0\u202f]?[$%]|(?<=\p{L} ?)&(?= ?\p{L})"
#: Page furniture comes in short lines; a paragraph may well speak of cookies.
BOILERPLATE_CHARS = 200
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "lorem ipsum", "privacy policy", "sign up for our newsletter", "skip to content",
    "subscribe to our newsletter", "terms of service", "terms of use",
)

WINDOW_WORDS = 8


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def line_passes(line: Column, max_separators: int = 2, max_symbol_share: float = 0.1, max_mark_share: float = 0.2,
                boilerplate: tuple[str, ...] = BOILERPLATE) -> Column:
    """Whether a line reads as prose: it ends like a sentence, is no menu
    (more than ``max_separators`` separators), is not strewn with symbols
    (more than one, and more than ``max_symbol_share`` per word, those of
    prices, percentages and names aside) or repeated
    marks (more than ``max_mark_share`` per word) and, if short, holds no
    boilerplate phrase. Blank lines pass, since they only separate
    paragraphs."""
    marked = line.rlike(f"[{SYMBOLS}{SEPARATORS}]")  # most lines hold none of either
    menu = _count(line, SEPARATORS) > max_separators
    n_words = _count(line, " ") + 1
    strewn = _count(F.regexp_replace(line, PLAIN_SYMBOLS, ""), SYMBOLS) > F.greatest(F.lit(1), max_symbol_share * n_words)
    shouted = line.rlike(REPEATED_MARK) & (F.regexp_count(line, F.lit(REPEATED_MARK)) > max_mark_share * n_words)
    phrase = F.lower(line).rlike("|".join(boilerplate)) if boilerplate else F.lit(False)
    prose = F.substring(F.rtrim(line), -24, 24).rlike(SENTENCE_END) & ~(marked & (menu | strewn)) & ~shouted & ~((F.length(line) < BOILERPLATE_CHARS) & phrase)
    return prose | (F.rtrim(line) == "")


def repeated_window_words(ws: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``window`` words that occurs at least
    twice in the array ``ws`` (its first occurrence counts too).

    Windows are hashed. Where hashes repeat, they are sorted with their
    positions, so equal ones become neighbours: the work grows as n log n
    with the text, not with its square.
    """
    starts = lambda h: F.when(F.size(h) >= window, F.sequence(F.lit(0), F.size(h) - window)).otherwise(F.array().cast("array<int>"))
    hashes = let(F.transform(ws, lambda w: F.xxhash64(w)),
                 lambda h: F.transform(starts(h), lambda i: F.xxhash64(F.slice(h, i + 1, window))))

    def repeated(s: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(s, j)["hash"] == x["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["start"]))

    def covered(p: Column) -> Column:
        step = F.transform(p, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(p, j + 1) - x, F.lit(window))))
        return F.aggregate(step, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(let(let(placed, repeated), covered))

    return let(hashes, count)


def _statistics(body: Column) -> list[Column]:
    """A struct of n_words, word_chars and n_repeat_words, and the other counts."""
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return [
        let(words(body), lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"), F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            repeated_window_words(ws).alias("n_repeat_words"))).alias("words"),
        F.when(body.rlike(f"[{SYMBOLS}]"), _count(body, SYMBOLS)).otherwise(0).cast("long").alias("n_symbols"),
        let(lines, lambda ls: (F.size(ls) - F.size(F.array_distinct(ls))).cast("long")).alias("n_dup_lines"),
    ]


def judge_documents(docs: DataFrame, text: str = "text", min_words: int = 20, max_repeat_percent: int = 30,
                    max_lost_share: float = 0.5, **rules) -> DataFrame:
    """All rows of ``docs`` with their statistics, ``clean_text`` (failed
    lines removed), base_failed (under ``min_words`` words, or over
    ``max_repeat_percent`` % of them in repeated runs) and ``kept``: the base
    rules pass and line cleaning took at most ``max_lost_share`` of the text.

    NULL and blank texts have no words and are rejected. Rows are judged one
    by one, so repeated rows get equal verdicts. Added columns replace
    columns of the same name.
    """
    cleaned = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda line: line_passes(line, **rules)), "\n")
    # inline() computes the statistics once per row; as plain columns they
    # would be computed again wherever a later filter uses them.
    measured = docs.select(F.struct("*").alias("row"), F.inline(F.array(F.struct(
        cleaned.alias("clean_text"), *_statistics(F.coalesce(F.col(text), F.lit("")))))))
    n, repeats = F.col("words.n_words"), F.col("words.n_repeat_words")
    failed = (n < min_words) | (100 * repeats > max_repeat_percent * n)
    left = F.length(F.regexp_replace(F.coalesce("clean_text", F.lit("")), SPACE, ""))
    return with_new_columns(measured, docs.columns, {
        "clean_text": F.col("clean_text"), "n_words": n, "word_chars": F.col("words.word_chars"), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("n_dup_lines"), "n_repeat_words": repeats, "base_failed": failed,
        "kept": ~failed & (left >= (1 - max_lost_share) * F.col("words.word_chars"))})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_documents(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
