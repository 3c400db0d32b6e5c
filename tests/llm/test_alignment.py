import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crashlens.llm import alignment
from crashlens.llm.alignment import align_tokenizers
from crashlens.llm.tokens import load_model


def plain(text, a, b, a_bytes, b_bytes):
    """Groups and links of one text, by comparing all tokens with each other."""
    if not text:
        return None
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spans = []
    for own, known in zip(ids, (a_bytes, b_bytes)):
        if b"".join(known[i] for i in own) != (" " + text).encode():
            return None
        at, out = 0, []
        for i in own:
            out.append((at, at := at + len(known[i]), i))
        spans.append(out)
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
    cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
    parts = [[",".join(str(i) for s, e, i in side if lo <= s and e <= hi) for side in spans] for lo, hi in zip([0, *cuts], cuts)]
    return len(ids[0]), len(ids[1]), ";".join("|".join(p) for p in parts), links


@pytest.mark.parametrize("frequent", [20, 1 << 19])
def test_matches_comparing_all_tokens(monkeypatch, documents, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 100)
    models = load_model(), load_model(name="piece_bpe_32k.model")
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    known = [alignment.token_bytes(m) for m in models]
    rng = random.Random(3)
    parts = ["the harbour", " ", "  ", "\n", "island", "Überfahrt", "漢字", "😀", "!?", "12345", "<|endoftext|>", "<s>", "\t", "é", "unbelievably"]
    texts = [None, "", " ", "odd ▁ blank"] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(60)]
    expected = [plain(t, a, b, *known) for t in texts]
    count = Counter(link for e in expected if e for link in e[3])
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    docs, pairs = align_tokenizers(documents(texts), *models)
    assert {(r.a_id, r.b_id): (r.n, r.best) for r in pairs.collect()} == {p: (n, n == most[p[1]]) for p, n in count.items()}
    rows = {r.doc_id: tuple(r)[1:] for r in docs.collect()}
    assert len(rows) == len(texts) and expected[3] is None
    for i, e in enumerate(expected):
        assert rows[i] == ((0, 0, 0, 0, "", 0, 0) if e is None else (
            e[0], e[1], e[2].count(";") + 1, len(e[3]), hashlib.sha256(e[2].encode()).hexdigest(),
            sum(count[x] == most[x[1]] for x in e[3]), sum(count[x] for x in e[3])))


def test_no_rows_repeated_rows_and_long_texts(documents, crowded):
    models = load_model(), load_model(name="piece_bpe_32k.model")
    assert align_tokenizers(documents([]), *models)[0].count() == 0
    rows = align_tokenizers(documents([(1, "one two"), (1, "one two"), (None, "word " * 50_000)]), *models)[0].collect()
    assert sorted((r.doc_id or 0, r.n_groups) for r in rows)[1:] == [(1, 2), (1, 2)] and len(rows) == 3
    assert align_tokenizers(crowded(["one"]), *models)[0].first().n_links == 1


def test_groups_and_links_of_a_spelled_text():
    known = alignment.Spelling([b"a", b"b", b"ab", b"abc", b"c", b""])
    whole = np.frombuffer(b"ababcc", np.uint8)
    a, b = np.array([0, 1, 2, 4, 4], dtype="<u4"), np.array([2, 3, 4], dtype="<u4")
    n, groups, links = alignment.align(a, known.ends(a, whole), b, known.ends(b, whole), 10)
    assert (n, groups, links.tolist()) == (3, b"0,1|2;2,4|3;4|4", [2, 12, 23, 43, 44])
    assert known.ends(a[:4], whole) is None and known.ends(a[::-1], whole) is None
