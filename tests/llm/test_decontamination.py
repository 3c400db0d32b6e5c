import random

import pytest

from crashlens.llm import decontamination
from crashlens.llm.decontamination import Index, find_leaks

ITEM = "Which lighthouse guards the northern entrance of the old fishing harbour? The red lighthouse on Gull Rock does."


@pytest.mark.parametrize("postings", [2, 32])
def test_search_finds_what_scoring_every_item_finds(monkeypatch, postings):
    monkeypatch.setattr(decontamination, "POSTINGS", postings)
    rng = random.Random(2)
    for _ in range(300):
        index = Index((i, " ".join(rng.choices("abcdef", k=rng.randint(1, 9))), "") for i in range(rng.randint(1, 30)))
        ws = rng.choices("abcdef", k=12)
        pairs, threshold = set(zip(ws, ws[1:])), rng.choice([0.2, 0.4, 0.7, 1.0])
        scores = {i: sum(w for p in pairs for j, w in index.postings.get(p, []) if j == i) for i in range(len(index.items))}
        assert dict(index.search(pairs, threshold)) == pytest.approx({i: s for i, s in scores.items() if s >= threshold - 1e-9})


def test_leaks(spark, documents):
    filler = " ".join(f"filler{i}" for i in range(100))
    question, answer = ITEM.split("? ")
    texts = [f"{filler} {ITEM} {filler}", ITEM.upper().replace(" ", "\n"), filler, f"{filler} {question}?", answer, None, "",
             ITEM.replace("northern", "southern"), (filler + " ") * 500 + ITEM]
    items = spark.createDataFrame([(7, ITEM), (8, "An item nobody copied, about something else entirely."), (9, None), (10, "word")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(texts), items).collect()}
    assert found == {(0, 7), (1, 7), (8, 7)}
    parted = spark.createDataFrame([(7, question, answer)], "item_id long, question string, answer string")
    assert {r.doc_id for r in find_leaks(documents(texts), parted).collect()} == {0, 1, 8}


def test_items_without_an_answer_are_verified_whole(spark, documents):
    item = " ".join(f"word{i}" for i in range(40)) + ". Er."
    texts = [item.replace("Er.", "Ed."), item.removesuffix(" Er."), " ".join(item.split()[:25])]
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(documents(texts), items).collect()} == {0, 1}


def test_several_blocks_give_the_same_pairs(spark, documents, crowded, monkeypatch):
    rng = random.Random(9)
    texts = [f"{i} opens the gate of garden number {i} and counts {i * 7} trees behind wall {i * 3}" for i in range(40)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    changed = [" ".join("other" if rng.random() < 0.08 else w for w in t.split()) for t in texts]
    pairs = lambda: sorted((*r[:2], *(round(x, 9) for x in r[2:])) for r in find_leaks(documents(texts + changed), items).collect())
    whole = pairs()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    assert pairs() == whole
    assert {(i, i) for i in range(40)} <= {p[:2] for p in whole} and 40 < len({p[0] for p in whole}) < 80
    assert find_leaks(documents([]), items).count() == 0
    assert find_leaks(documents(texts), items.limit(0)).count() == 0
    assert find_leaks(crowded([ITEM]), items).count() == 0
