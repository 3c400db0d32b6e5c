import random

from crashlens.llm.line_dedup import drop_repeated_lines, edits_allowed, find_words, near, parities, seeds, within_one_word


def expected(texts, min_words=4, min_near_words=10):
    first = {}
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            if len(line.split()) >= min_words:
                first.setdefault(tuple(line.split()), (i, n))
    near = {at for ws, at in first.items() if len(ws) >= min_near_words and any(
        other < at and abs(len(vs) - len(ws)) <= edits_allowed(len(ws)) and distance(vs, ws) <= edits_allowed(len(ws)) for vs, other in first.items())}
    keep = lambda i, n, line: len(line.split()) < min_words or (first[tuple(line.split())] == (i, n) and (i, n) not in near)
    return [None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if keep(i, n, x)) for i, t in enumerate(texts)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_within_one_word_is_an_edit_distance():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = (rng.choices("ab", k=rng.randint(1, 5)) for _ in range(2))
        assert within_one_word(" ".join(a), " ".join(b)) == (distance(a, b) <= 1)


def test_near_is_an_edit_distance_that_grows_with_the_line():
    rng = random.Random(4)
    for _ in range(1500):
        a = rng.choices("abcd", k=rng.randint(28, 70))
        b = list(a)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(b))
            b[at:at + rng.choice([0, 1])] = rng.choices("abcd", k=rng.choice([0, 1]))
        assert near(" ".join(a), " ".join(b)) == (distance(a, b) <= edits_allowed(len(b)))


def test_near_long_lines_share_a_seed():
    rng = random.Random(8)
    missed = 0
    for _ in range(3000):
        n = rng.choice([32, 47, 64, 200])
        a = [str(rng.random()) for _ in range(n)]
        b = list(a)
        for at in rng.sample(range(n), edits_allowed(n)):
            b[at] = "changed"
        missed += not set(seeds([w.encode() for w in a])[0]) & set(seeds([w.encode() for w in b])[0])
    assert missed <= 30


def test_parities_never_rule_out_near_lines():
    rng = random.Random(5)
    for _ in range(1500):
        a = rng.choices([b"a", b"b", b"c", b"d"] + [bytes([i]) for i in range(97, 180)], k=rng.randint(1, 90))
        b = list(a)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.choice([0, 1])] = rng.choices([b"a", b"x", b"y"], k=rng.choice([0, 1]))
        turned = sum(((x ^ y) % (1 << 64)).bit_count() for x, y in zip(parities(a).tolist(), parities(b).tolist()))
        assert turned <= 2 * distance(a, b)


def test_words_are_found_and_told_apart():
    rng = random.Random(3)
    # Made-up bytes: all kinds of white space, a zero byte, and words of up to 40 bytes.
    text = b"".join(rng.choice([b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r", b"  "]) + bytes(rng.choices(b"ab\x00\x1c\xc3", k=rng.randint(1, 40))) for _ in range(5000))
    for part in (b"", b" \n", b"one", text, text + b" "):
        starts, stops, hashes = find_words(part)
        words = [part[i:j] for i, j in zip(starts, stops)]
        assert words == part.split()
        assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_blank_texts_alone(documents):
    assert [(r.text, r.n_dropped) for r in drop_repeated_lines(documents([""])).collect()] == [("", 0)]


def test_long_lines_with_a_few_changes_and_a_shorter_first_line(documents):
    ws = [f"w{i}" for i in range(60)]
    changed = [w + "x" * (i in (5, 30, 50)) for i, w in enumerate(ws)]
    rows = drop_repeated_lines(documents([" ".join(t) for t in (ws, changed, ws[20:29], ws[20:30])])).collect()
    assert {r.doc_id for r in rows if r.n_dropped} == {1, 3}


def test_matches_comparing_all_lines(documents):
    rng = random.Random(7)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(n)] for n in (3, 4, 9, 10, 11, 15, 16, 17, 31, 32, 33, 50, 64)]

    def line():
        ws = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4])):
            at = rng.randrange(len(ws))
            ws[at:at + rng.choice([0, 1])] = rng.choices("abxy", k=rng.choice([0, 1]))
        return rng.choice([" ", "  "]).join(ws)

    texts = [None, "", "\n\n"] + ["\n".join(line() for _ in range(rng.randint(0, 12))) for _ in range(60)]
    got = {r.doc_id: r for r in drop_repeated_lines(documents(texts)).collect()}
    for i, text in enumerate(expected(texts)):
        assert got[i].text == text
        assert got[i].n_dropped == (0 if text is None else len(texts[i].split("\n")) - len(text.split("\n")) if text or not texts[i] else len(texts[i].split("\n")))


def test_a_large_group_of_near_lines_keeps_its_first(documents):
    texts = [f"weather report for station {i} issued by the harbour office this morning" for i in range(400)]
    kept = [r.doc_id for r in drop_repeated_lines(documents(texts)).where("n_dropped = 0").collect()]
    assert kept == [0]


def test_repeated_rows_long_lines_and_other_columns(documents, crowded):
    long = " ".join(str(i) for i in range(30_000))
    rows = drop_repeated_lines(documents([(1, long), (1, long), (2, long + " end"), (None, None)])).collect()
    assert sorted((r.doc_id or 0, len(r.text or "")) for r in rows) == [(0, 0), (1, len(long)), (1, len(long)), (2, 0)]
    assert drop_repeated_lines(documents([])).count() == 0
    row = drop_repeated_lines(crowded(["one two three four"])).first()
    assert (row.text, row.n_dropped, row.version, row.row) == ("one two three four", 0, "own version", "own row")
