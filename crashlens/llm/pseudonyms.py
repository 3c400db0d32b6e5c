"""Pseudonyms that keep the format of personal numbers, dates and addresses.

Every value found in a text is checked (check digits, ranges, calendar) and
replaced by another valid value of the same format. The replacement is a
keyed permutation, a Feistel network over the numbers of that format: equal
values get equal pseudonyms in every document, however they are punctuated,
different values stay different, and whoever holds the key can reverse it.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator
from datetime import date, datetime
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read

ROUNDS = 8
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Orders of day, month and year in which a date may be read, the likelier first.
DATE_ORDERS = {"date": ["%Y%m%d"], "day_first": ["%d%m%Y", "%m%d%Y"]}
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]++)(@[\w-]+(?:\.[\w-]+)+)", re.ASCII)
VALUE = re.compile(
    r"""(?<![\w.+-])(?:
      (?P<date>\d{4}-\d\d-\d\d)
    | (?P<day_first>\d\d[./]\d\d[./]\d{4})
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
    | (?P<social>\d{3}-\d\d-\d{4})
    | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})
    | (?P<card>\d(?:[ -]?\d){12,18})
    )(?![\w-]|\.\d)""", re.ASCII | re.VERBOSE)


def permute(number: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` reverses
    it. Numbers that leave the range are permuted again until they return."""
    half = isqrt(max(size, 1) - 1) + 1

    def mix(turn: int, value: int) -> int:
        data = f"{kind}:{size}:{turn}:{value}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=32).digest(), "big") % half

    while True:
        left, right = divmod(number, half)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = (right - mix(turn, left)) % half, left
            else:
                left, right = right, (left + mix(turn, right)) % half
        number = left * half + right
        if number < size:
            return number


def permute_characters(text: str, key: bytes, kind: str, back: bool = False) -> str:
    """Permute the letters and digits of ``text``; each stays a digit, a
    small or a capital letter, and other characters stay as they are."""
    sets = [next((a for a in ALPHABETS if c in a), c) for c in text]
    number = 0
    for c, a in zip(text, sets):
        number = number * len(a) + a.index(c)
    number = permute(number, prod(map(len, sets)), key, kind + ":" + "".join(a[0] for a in sets), back)
    out = []
    for a in reversed(sets):
        number, i = divmod(number, len(a))
        out.append(a[i])
    return "".join(reversed(out))


def check_digit(payload: str) -> str:
    """The digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    fresh = iter(digits)
    return re.sub(r"\d", lambda _: next(fresh), shape, flags=re.ASCII)


def _day(digits: str, order: str) -> date | None:
    try:
        day = datetime.strptime(digits, order).date()
    except ValueError:
        return None
    return day if FIRST_DAY <= day.toordinal() <= LAST_DAY else None


def card_end(value: str) -> int | None:
    """Where the card number ends that ``value`` begins with. An expiry date
    or a security code may follow it, so every group of digits may be the last.

    The usual lengths come first (14 to 16 digits after a 3, else 16), then
    longer and shorter ones: what follows a card does not change how it is read.
    """
    usual, found = 14 if value[0] == "3" else 16, []
    for m in re.finditer(r"\d+", value, re.ASCII):
        digits = re.sub(r"\D", "", value[:m.end()])
        if len(digits) >= 13 and check_digit(digits[:-1]) == digits[-1]:
            found.append((len(digits) < usual, len(digits), m.end()))
    return min(found)[2] if found else None


def _card(value: str, key: bytes, back: bool) -> str | None:
    """The pseudonym of the card number that ``value`` begins with."""
    end = card_end(value)
    if end is None:
        return None
    new = pseudonym("card", value[:end], key, back)
    while card_end(new + value[end:]) != end:  # going on until it is read alike keeps it reversible
        new = pseudonym("card", new, key, back)
    return new


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of ``value``, or None if it is no valid value of its kind."""
    digits = re.sub(r"\D", "", value)
    if kind in ("date", "day_first"):
        day, order = next(((d, o) for o in DATE_ORDERS[kind] if (d := _day(digits, o))), (None, ""))
        if day is None:
            return None
        late, moved = day.day > 12, None
        while moved is None or (moved.day > 12) != late:  # days that could be months stay so, and the order is read alike
            moved = date.fromordinal(FIRST_DAY + permute((moved or day).toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", back))
        return _refill(value, moved.strftime(order))
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, back).to_bytes(4, "big")))
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1]:
            return None
        payload = digits[0] + permute_characters(digits[1:-1], key, kind, back)
        return _refill(value, payload + check_digit(payload))
    if kind == "social":
        valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
        if not valid(digits):
            return None
        digits = permute_characters(digits, key, kind, back)
        while not valid(digits):  # going on until the result is valid keeps it a permutation
            digits = permute_characters(digits, key, kind, back)
        return _refill(value, digits)
    # Telephone numbers: the country code stays, and the whole has 8 to 15 digits.
    code = re.match(r"\+(1|\d{1,3}(?=\D)|\d\d)", value)
    code = code[1] if code else ""
    if not 8 <= len(digits) <= 15:
        return None
    return _refill(value, code + permute_characters(digits[len(code):], key, "phone" + code.removeprefix("1"), back))


def replace_values(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """``text`` with pseudonyms in place of its personal values, and their number."""
    found, at, parts = 0, 0, []
    def address(m: re.Match) -> str:
        nonlocal found
        found += 1
        return permute_characters(m[1], key, "email", back) + m[2]

    while m := VALUE.search(text, at):
        new = _card(m[0], key, back) if m.lastgroup == "card" else pseudonym(m.lastgroup, m[0], key, back)
        found += new is not None
        parts += [text[at:m.start()], m[0] if new is None else new]
        at = m.start() + len(new) if new and m.lastgroup == "card" else m.end()  # a card may end before the match does
    text = "".join(parts) + text[at:]
    return (EMAIL.sub(address, text) if "@" in text else text), found


def pseudonymise(docs: DataFrame, key: bytes, id: str = "doc_id", text: str = "text", back: bool = False) -> DataFrame:
    """Per row of ``docs``: its id, the text with pseudonyms, and n_values,
    the number of values replaced (long). With ``back`` pseudonyms turn into
    the original values again.

    Replaced are telephone, payment card and social security numbers, IPv4
    addresses, dates from 1900 to 2099 and the local part of e-mail
    addresses. Values that fail their check stay. NULL text stays NULL.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            new = [(None, 0) if t is None else replace_values(t, key, back) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([t for t, _ in new], pa.string()), pa.array([n for _, n in new], pa.int64())],
                                             ["id", "text", "n_values"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, text string, n_values long").select(
        F.col("id").alias(id), F.col("text").alias(text), "n_values")


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms. The key is the session's
    ``spark.crashlens.pseudonymKey``; unset, a new one is drawn, and
    pseudonyms agree within this run only."""
    key = spark.conf.get("spark.crashlens.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymise(read(spark, folder, "documents"), hashlib.sha256(key.encode()).digest())
