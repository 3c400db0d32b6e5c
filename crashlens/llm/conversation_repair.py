"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn. Turns may be kept, given another role, deleted or inserted,
each at a cost. The cheapest edits are found by iterative-deepening A*:
a depth-first search under a cost bound that rises until a path fits. Edits
are tried in alphabetical order, so of equally cheap repairs the first one is
taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import written

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: What is accepted so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that an inserted or changed turn gets after each of these.
WANTED = "uuau"
#: Costs of ending in each of these, if nothing follows.
END = (0, inf, inf, 0)
#: Turns searched at once; longer conversations are searched part by part, from the last one.
PART = 32
#: Turns that share a block while a conversation is put together.
BLOCK = 4096


class Search:
    """The cheapest edits of one part of a conversation.

    ``turns`` has a letter for each turn: the initial of its role, or ``?``
    for an unknown one, in upper case (``!``) if its text is truncated, and
    ``-`` for a turn that must go. ``ends`` holds the costs of what follows.
    """

    def __init__(self, turns: str, ends: tuple[float, ...], last: bool) -> None:
        self.turns, self.ends, self.last = turns, ends, last
        self.role = turns.replace("!", "?").lower()
        # The least that the turns from each one on can cost: their own faults,
        # and one for each pair of neighbours that doesn't fit. An edit that
        # costs two mends two such pairs at most.
        self.least = [float(min(ends))]
        self.first = [""]
        for turn, role in zip(reversed(turns), reversed(self.role)):
            after = self.first[-1]
            if turn == "-":
                self.least.append(self.least[-1] + DELETE)
                self.first.append(after)
                continue
            fits = not after or role + after in ("su", "ua", "au")
            self.least.append(self.least[-1] + (TRUNCATED if turn in "SUA!" else 0) + (not fits))
            self.first.append(role)
        self.least.reverse()
        self.first.reverse()
        #: What a failed search has shown the rest to cost at least.
        self.failed: dict[tuple[int, int], float] = {}

    def bound(self, at: int, state: int) -> float:
        if (at, state) in self.failed:
            return self.failed[at, state]
        if at == len(self.turns) and not self.last:
            return self.ends[state]
        first = self.first[at]
        return self.least[at] + (bool(first) and (state, first) not in NEXT)

    def edits(self, at: int, state: int) -> Iterator[tuple[str, float, int, int]]:
        """Edits in alphabetical order, with their costs and where they lead."""
        wanted = WANTED[state]
        more = at < len(self.turns)
        if more:
            yield "D", DELETE, at + 1, state
        if more or self.last:
            yield "I" + wanted, INSERT, at, NEXT[state, wanted]
        if more and self.turns[at] != "-":
            own = TRUNCATED if self.turns[at] in "SUA!" else 0
            if (state, self.role[at]) in NEXT:
                yield "K", own, at + 1, NEXT[state, self.role[at]]
            if self.role[at] != wanted:
                yield "R" + wanted, REROLE + own, at + 1, NEXT[state, wanted]

    def descend(self, at: int, state: int, left: float, path: list[str]) -> int | None:
        """Extend ``path`` to the first one that costs at most ``left``;
        returns where it ends."""
        if self.bound(at, state) > left:
            return None
        if at == len(self.turns) and self.ends[state] <= left:
            return state
        least = inf
        for edit, cost, then, reached in self.edits(at, state):
            path.append(edit)
            end = self.descend(then, reached, left - cost, path)
            if end is not None:
                return end
            path.pop()
            least = min(least, cost + self.bound(then, reached))
        self.failed[at, state] = max(least, self.bound(at, state))
        return None

    def cheapest(self, state: int) -> tuple[float, tuple[str, ...], int]:
        """The cost of the cheapest edits from ``state``, the edits, and where they end."""
        while (most := self.bound(0, state)) < inf:
            path: list[str] = []
            end = self.descend(0, state, most, path)
            if end is not None:
                return most, tuple(path), end
        return inf, (), state


@lru_cache(maxsize=1 << 16)
def _cheapest(turns: str, ends: tuple[float, ...], last: bool, states: tuple[int, ...]) -> list[tuple[float, tuple[str, ...], int]]:
    search = Search(turns, ends, last)
    return [search.cheapest(s) for s in states]


def repair(turns: str) -> tuple[int, list[str]]:
    """The cost of the cheapest repair of a conversation, written as for
    :class:`Search`, and its edits: D, K, and I or R with the initial of the
    role given."""
    starts = range(0, max(1, len(turns)), PART)
    ends, parts = END, []
    for start in reversed(starts):
        found = _cheapest(turns[start:start + PART], ends, start == starts[-1], tuple(range(4)) if start else (START,))
        # Only relative costs matter to the search, which keeps its cache small.
        least = min(f[0] for f in found)
        parts.append((found, least))
        ends = tuple(f[0] - least for f in found)
    edits, state = [], START
    for found, _ in reversed(parts):
        _, path, state = found[state]
        edits += path
    return int(sum(least for _, least in parts)), edits


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block of a conversation, the edits at each of its turns,
    those of inserted turns included, separated by blanks."""
    for b in batches:
        firsts, out = [], []
        for blocks in b.column(0).to_pylist():
            _, edits = repair("".join(x["turns"] for x in blocks))
            runs, run = [], ""
            for e in edits:
                run += e
                if e[0] != "I":
                    runs.append(run)
                    run = ""
            runs[-1] += run
            at = 0
            for x in blocks:
                firsts.append(x["first"])
                out.append(" ".join(runs[at:at + len(x["turns"])]))
                at += len(x["turns"])
        yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(out, pa.string())], ["first", "edits"])


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every edit of the cheapest repairs, one row each: ``conversation``,
    place (rises in the order of the edits, with gaps), edit (Delete, Insert,
    Keep or Rerole), ``turn``, ``role`` and ``text`` (as they were; NULL for
    an inserted turn), new_role (NULL for a deleted one) and fault (blank,
    duplicate, truncated or NULL).

    Turns come in the order of ``turn`` (NULL first), then of role and text.
    Blank turns, and those that repeat role and text of an earlier one, are
    deleted. A text is truncated if it doesn't end in ``.``, ``!`` or ``?``;
    keeping it adds to the cost. Roles are told by their first letter. NULL
    texts are blank, NULL roles unknown, and NULL conversations are one.
    Other columns are not carried.

    Only a conversation's letters, one per turn, ever meet in one task.
    """
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    # Equal rows are told apart, so that many of them need not share a task.
    rows = rows.withColumn("copy", F.monotonically_increasing_id()).orderBy("conv", F.asc_nulls_first("turn"), "role", "text", "copy")
    rows = written(rows.drop("copy").withColumn("id", F.monotonically_increasing_id()))
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+$", "")
    first = rows.groupBy("conv", "role", F.md5("text")).agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first"))
    fault = F.when(body == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated")
    judged = written(rows.select("conv", "role", "text", "id").join(first, "id", "left").select("conv", "id", fault.alias("fault"), F.substring("role", 1, 1).alias("initial")))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.translate(F.upper(known), "?", "!")).otherwise(known)
    blocks = judged.groupBy("conv", F.floor(F.col("id") / BLOCK)).agg(
        F.min("id").alias("first"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("id", letter.alias("letter")))), lambda x: x["letter"]), "").alias("turns"))
    whole = blocks.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("first", "turns"))).alias("blocks"))
    runs = whole.select("blocks").mapInArrow(_find_edits, "first long, edits string")
    edits = runs.select("first", F.posexplode(F.split("edits", " ")).alias("n", "run")).select((F.col("first") + F.col("n")).alias("id"), "run")
    one = rows.join(edits, "id").join(judged.select("id", "fault"), "id").select("*", F.posexplode(F.regexp_extract_all("run", F.lit("[A-Z][a-z]?"), F.lit(0))).alias("step", "edit"))
    kind, given, made = F.substring("edit", 1, 1), F.substring("edit", 2, 1), F.col("edit").startswith("I")
    own = lambda c: F.when(~made, F.col(c))
    return one.select(
        F.col("conv").alias(conversation), F.struct("id", "step").alias("place"),
        F.when(kind == "D", "Delete").when(kind == "I", "Insert").when(kind == "K", "Keep").otherwise("Rerole").alias("edit"),
        own("turn").alias(turn), own("role").alias(role), own("text").alias(text),
        F.when(given == "u", "user").when(given == "a", "assistant").when(kind == "K", F.col("role")).alias("new_role"), own("fault").alias("fault"))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order, read as a stream."""
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    costs = {"Delete": DELETE, "Insert": INSERT, "Keep": 0, "Rerole": REROLE}
    now, kind = None, pa.int64()

    def row() -> tuple:
        own, seen = now, now["turns"]
        gaps = own["last"] - own["low"] + 1 - seen if seen else 0
        return own["conv"], gaps, own["blank"], own["duplicate"], own["truncated"], own["illegal"], own["cost"], own["audit"].decode(), own["hash"].hexdigest()

    for b in batches:
        kind, out = b.schema.field(0).type, []
        for conv, edit, turn, role, text, new_role, fault in zip(*(c.to_pylist() for c in b.columns)):
            if now is None or now["conv"] != conv:
                if now is not None:
                    out.append(row())
                now = dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal", "cost"), 0) | {
                    "conv": conv, "low": None, "last": None, "before": None, "audit": bytearray(), "hash": hashlib.sha256(), "any": False}
            now["audit"] += edit[0].encode()
            now["cost"] += costs[edit] + (TRUNCATED if fault == "truncated" and edit != "Delete" else 0)
            if fault:
                now[fault] += 1
            if edit != "Insert":
                initial = (role or "")[:1]
                now["illegal"] += now["before"] is not None and now["before"] + initial not in ("su", "ua", "au")
                now["before"] = initial
                if turn is not None and turn != now["last"]:
                    now["low"] = turn if now["low"] is None else now["low"]
                    now["last"], now["turns"] = turn, now["turns"] + 1
            if edit != "Delete":
                now["hash"].update(("\n" * now["any"] + f"{new_role or ''}:{text or ''}").encode())
                now["any"] = True
        columns = list(zip(*out)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, *[pa.int64()] * 6, pa.string(), pa.string()))], names)
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row(), (kind, *[pa.int64()] * 6, pa.string(), pa.string()))], names)


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role,
    text) and how it was repaired: conv_id, gaps (missing turn numbers),
    blank, duplicate and truncated (turns by their fault), illegal
    (neighbouring turns whose roles don't follow each other), cost, audit (the
    initials of the edits) and repaired_sha256 (of the repaired turns,
    written as ``role:text``, one per line).

    Each conv_id of ``conversations`` has a row, also when no turn is left."""
    edits = repair_conversations(turns)
    kind = edits.schema["conv_id"].dataType.simpleString()
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = ordered.select("conv_id", "edit", "turn", "role", "text", "new_role", "fault").mapInArrow(
        _summarise, f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = conversations.select("conv_id").distinct()
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("conv")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
