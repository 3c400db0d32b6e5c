import hashlib
import heapq
import random
import re
import time

import pytest

from crashlens.llm import conversation_repair
from crashlens.llm.conversation_repair import conversation_report, repair, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def plain(turns):
    """Cheapest edits by taking the cheapest, then the first in the alphabet, of all open paths."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        for r in follow.replace("s", ""):
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + r))
        if at < len(turns):
            t = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if t != "-":
                own = t in "SUA!"
                for r in follow:
                    if t.lower() == r:
                        heapq.heappush(queue, (cost + own, audit + "K", at + 1, roles + r))
                    if r != "s":
                        heapq.heappush(queue, (cost + own + 2, audit + "R", at + 1, roles + r))


@pytest.mark.parametrize("part", [3, 32])
def test_repairs_are_the_cheapest_and_first(monkeypatch, part):
    monkeypatch.setattr(conversation_repair, "PART", part)
    rng = random.Random(part)
    for _ in range(1500):
        turns = "".join(rng.choices("suaSUA?!-", weights=[1, 5, 5, 1, 2, 2, 1, 1, 2], k=rng.randint(0, 11)))
        cost, edits = repair(turns)
        assert (cost, "".join(e[0] for e in edits)) == plain(turns), turns


def test_long_conversations_take_linear_time():
    rng = random.Random(1)
    started = time.process_time()
    cost, edits = repair("".join(rng.choices("suaUA?-", k=20_000)))
    assert sum(e[0] != "I" for e in edits) == 20_000 and time.process_time() - started < 20


def test_report(spark):
    # Conversations made up for this test.
    turns = [
        (1, 0, "user", "Is the ferry late?"), (1, 1, "assistant", "Yes."),
        (2, None, "user", "Hello."), (2, 0, "system", "Be brief."), (2, 3, "user", "Hello."), (2, 5, "assistant", "It leaves at"),
        (3, 0, "user", " \t"), (3, 0, None, None), (None, 1, "user", "Who?"), (None, 1, "user", "Who?"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    every = rows.select("conv_id").union(spark.createDataFrame([(4,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in conversation_report(rows, every).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Is the ferry late?", "assistant:Yes.")),
        2: (3, 0, 1, 1, 1, 7, "KDDK", digest("user:Hello.", "assistant:It leaves at")),
        3: (0, 2, 0, 0, 1, 6, "DD", digest()),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 1, 0, 1, 5, "KDI", digest("user:Who?", "assistant:")),
    }


def test_no_rows_and_other_columns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_report(empty, empty).count() == 0
    one = spark.sql("SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, 'Hi.' AS text, 'own' AS edit, 'own' AS id")
    assert [(r.edit, r.new_role) for r in repair_conversations(one).orderBy("place").collect()] == [("Keep", "user"), ("Insert", "assistant")]
