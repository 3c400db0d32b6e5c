import random

import pytest
import xxhash

from crashlens.llm import simhash


def fingerprint(text):
    ws = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [" ".join(ws[i:i + 3]) for i in range(len(ws) - 2)] or ([" ".join(ws)] if ws else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("paired_cell", [1, 32])
def test_matches_comparing_all_fingerprints(documents, monkeypatch, paired_cell):
    monkeypatch.setattr(simhash, "PAIRED_CELL", paired_cell)
    rng = random.Random(5)
    texts = [None, "", "One", "one", "one\ttwo", "ÉA b c", "éa b c"]
    for _ in range(12):
        ws = rng.choices([f"w{i}" for i in range(500)], k=150)
        for _ in range(6):
            texts.append(" ".join(ws))
            ws = list(ws)
            ws[rng.randrange(len(ws))] = "changed"
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    group = components(prints)
    rows = simhash.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert all(len(r.fingerprint) == 16 for r in rows)


def test_links_at_the_bit_limit(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(40)]
    for bits in ([63, 62], [1, 0], [0, 40], [5, 6, 7]):
        values += [v ^ sum(1 << b for b in bits) for v in values[:10]]
    signed = [v - (1 << 64) if v >> 63 else v for v in set(values)]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    hubs = {}
    for r in found:
        hubs.setdefault(r.hub, set()).add(r.fingerprint)
    pairs = {(a, b) for group in hubs.values() for a in group for b in group if a < b}
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert near <= pairs and near


def test_no_rows_and_rows_without_ids(documents, crowded):
    assert simhash.near_duplicates(documents([])).count() == 0
    rows = simhash.near_duplicates(documents([(None, "a b c d"), (4, "a b c d"), (4, "a b c d")])).collect()
    assert {r.component_id for r in rows} == {4} and len(rows) == 3
    assert simhash.near_duplicates(crowded(["a"])).first().component_id == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(documents(["a"]), max_bits=3)
