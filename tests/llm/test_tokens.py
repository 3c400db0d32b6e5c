import os
import random

import pytest
from tokenizers import Tokenizer

from crashlens.llm import tokens

PARTS = ["a", "word", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "\r\n", "é", "漢", "ж", "\u0301", "×", "😀", "1", "23", "-", "(", ".", "!", "'s", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_whole_text(monkeypatch, name):
    monkeypatch.setattr(tokens, "BATCH_CHARS", 7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    mine, whole = tokens.Encoder(tokens.load_model(path)), Tokenizer.from_file(path)
    rng = random.Random(1)
    for _ in range(800):
        texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(rng.randint(0, 12))]
        for text, ids in zip(texts, mine.encode(texts), strict=True):
            assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_special_tokens_may_be_plain_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    text = "over  <|endoftext|>\n\nout <|endoftext|>"
    for plain in (False, True):
        whole.encode_special_tokens = plain
        ids = whole.encode(text, add_special_tokens=False).ids
        assert (50256 in ids) != plain and next(tokens.Encoder(tokens.load_model(path), plain).encode([text])).tolist() == ids


def test_every_character_is_read_alike():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [f"a{c}1{c} {c}. {c}" for c in map(chr, range(0x3100)) if c.isprintable() or c.isspace()]
    ids = tokens.Encoder(tokens.load_model(path)).encode(texts)
    for text, mine, other in zip(texts, ids, Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False), strict=True):
        assert mine.tolist() == other.ids, repr(text)


def test_counts_per_document(documents, crowded):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "Grüße aus dem Hafen.", "x" * 5000, "long text " * 30_000]
    rows = tokens.count_tokens(documents(texts), tokens.load_model(), limit=512).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)
    assert len(rows) == len(texts)
    assert tokens.count_tokens(documents([]), tokens.load_model()).count() == 0
    assert tokens.count_tokens(crowded(["one"]), tokens.load_model()).first().n_tokens == 1


def test_sentencepiece_models(documents):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    n = len(sentencepiece.SentencePieceProcessor(model_file=path).encode("The ferry left."))
    assert tokens.count_tokens(documents(["The ferry left."]), tokens.load_model(path)).first().n_tokens == n
