import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm.packing import pack, pack_texts, place
from crashlens.llm.tokens import load_model


def test_best_fit_by_hand():
    sizes = np.array([[0.5], [0.7], [0.3], [0.5], [1.0]])
    bins = place(sizes, np.array([1.0]))
    assert bins[1] == bins[2] and bins[0] == bins[3] and len(set(bins)) == 3


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_every_capacity_holds(spark, score):
    rng = np.random.default_rng(4)
    rows = [(i, int(a), int(b), 1) for i, (a, b) in enumerate(rng.integers(1, [60, 40], (500, 2)))]
    items = spark.createDataFrame(rows, "id long, tokens long, cost long, documents int")
    most = {"tokens": 100, "cost": 80, "documents": 4}
    packed = pack(items, ["id"], most, groups=2, score=score).toPandas()
    assert sorted(packed["id"]) == list(range(500))
    sums = packed.groupby("sequence_id")[list(most)].sum()
    assert (sums <= list(most.values())).all().all()
    least = max(items.toPandas()[c].sum() / m for c, m in most.items())
    assert len(sums) <= 1.35 * least
    for _, g in packed.sort_values("offset").groupby("sequence_id"):
        assert list(g["offset"]) == list(g["tokens"].cumsum() - g["tokens"])


def test_an_item_that_fits_nowhere_is_an_error(spark):
    items = spark.createDataFrame([(1, 11)], "id long, tokens long")
    with pytest.raises(Exception, match="exceeds the capacity"):
        pack(items, ["id"], {"tokens": 10}, groups=1).collect()


def test_pieces_hold_every_token_once(documents, crowded):
    texts = [None, "", "one", "a b " * 40, "word " * 300, "same text", "same text"]
    model = load_model()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    packed = pack_texts(documents(texts), model, length=64).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 64
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for p in packed[packed["doc_id"] == i].sort_values("piece").itertuples():
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            assert p.length == 64 or p.piece == 0
            at += p.length
        assert at == len(ids)
    assert pack_texts(documents([]), model).count() == 0
    assert pack_texts(crowded(["one"]), model).first().length == 2
