import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm.balanced_packing import pack_evenly, place
from crashlens.llm.tokens import load_model


def plain(spans, room, even_at):
    room, cost, out, waiting = list(room), [0.0] * len(room), [], sorted(spans, key=lambda s: (-s[2], s[0], s[1]))
    while waiting and any(room):
        doc, start, n = waiting.pop(0)
        fits = [i for i, r in enumerate(room) if r >= n] or [i for i, r in enumerate(room) if r]
        at = min(fits, key=lambda i: (cost[i], i))
        taken = min(n, room[at])
        out.append((doc, start, taken, at))
        room[at] -= taken
        cost[at] += taken + taken**2 / even_at
        if taken < n:
            waiting = sorted([*waiting, (doc, start + taken, n - taken)], key=lambda s: (-s[2], s[0], s[1]))
    return out, waiting


def test_placement_matches_a_plain_search():
    assert place([(0, 0, 5), (1, 0, 3), (2, 0, 4)], [6, 6]) == ([(0, 0, 5, 0), (2, 0, 4, 1), (1, 0, 2, 1), (1, 2, 1, 0)], [])
    rng = random.Random(5)
    for _ in range(300):
        spans = [(i, 0, rng.randint(1, 30)) for i in range(rng.randint(0, 25))]
        room = [rng.choice([8, 32]) for _ in range(rng.randint(1, 9))]
        pieces, left = place(spans, room, 10)
        expected, waiting = plain(spans, room, 10)
        assert pieces == expected and sorted(left) == sorted(waiting)


@pytest.mark.parametrize("at_once", [3, 1024])
def test_every_id_once_and_no_padding(documents, at_once):
    rng = random.Random(6)
    texts = [None, "", "same text", "same text", "long " * 700] + [" ".join(rng.choices(["ferry", "harbour", "42"], k=rng.randint(1, 90))) for _ in range(60)]
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    packed = pack_evenly(documents(texts), load_model(), length=64, at_once=at_once).toPandas()
    for i, text in enumerate(texts):
        pieces = packed[packed["doc_id"] == i].sort_values("start")
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(pieces["ids"]), dtype="<u4").tolist() == ids
        assert list(pieces["start"]) == list(pieces["length"].cumsum() - pieces["length"]) and set(pieces["doc_tokens"]) == {len(ids)}
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        total = s["length"].sum()
        assert total <= 64 and total & (total - 1) == 0
        assert list(s["offset"]) == list(s["length"].cumsum() - s["length"])


def test_costs_are_close():
    rng = np.random.default_rng(1)
    sizes = rng.lognormal(4.5, 1, 4000).astype(int).clip(1, 300)
    pieces, _ = place([(i, 0, int(n)) for i, n in enumerate(sizes)], [1024] * (int(sizes.sum()) // 1024), 1024)
    cost = np.zeros(1 + max(p[3] for p in pieces))
    for _, _, n, at in pieces:
        cost[at] += n * n
    in_order = np.add.reduceat(np.square(sizes, dtype=float), np.flatnonzero(np.diff(np.cumsum(sizes) // 1024, prepend=-1)))
    assert cost.std() < 0.5 * in_order.std()


def test_no_rows_and_columns_of_the_same_name(documents, crowded):
    assert pack_evenly(documents([]), load_model()).count() == 0
    assert pack_evenly(crowded(["one"]), load_model()).first().doc_tokens == 2
