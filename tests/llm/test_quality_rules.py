import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crashlens.llm.quality_rules import judge_documents, line_passes

PROSE = "The ferry left the harbour shortly before noon. Nobody on the quay waved, for the rain had begun.\n" \
        "By evening the island lay ahead, grey and low, and the lamps were lit along the pier."


def statistics(text):
    text = text or ""
    ws = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(ws[i:i + 8]) for i in range(len(ws) - 7)]
    seen = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if seen[r] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_a_plain_count(documents):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "é 漢字 😀 x", "a b c d e f g h " * 3, "x\n x\nx\n\nx"]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "#", "  ", "\t", "|"], k=rng.randint(0, 80))) for _ in range(150)]
    texts.append("word other " * 20_000)
    got = {r.doc_id: r for r in judge_documents(documents(texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(text), text[:80]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_failed_lines_go_and_mostly_failed_documents_too(documents):
    menu = "Home | News | Weather | Sport | Contact"
    texts = [PROSE, f"{menu}\n{PROSE}\nAll rights reserved.", "\n".join([menu] * 3 + [f"Buy now {i} times!!" for i in range(20)]) + "\nShort end.", None]
    rows = {r.doc_id: r for r in judge_documents(documents(texts)).collect()}
    assert rows[0].kept and rows[0].clean_text == PROSE
    assert rows[1].kept and rows[1].clean_text == PROSE
    assert not rows[2].kept and not rows[2].base_failed and rows[2].clean_text == "Short end."
    assert not rows[3].kept and rows[3].clean_text is None


def test_sentences_may_end_in_any_marks(spark):
    clean = ["Over the whole year the price of bread rose by 12%.", "Did the ferry leave without them, really?!", "From the quay the harbour master kept shouting: Stop!!",
             "नाव दोपहर से पहले बंदरगाह से निकल गई।", "船は正午前に港を出た。」", "هل غادرت السفينة الميناء؟", "Le bateau est-il parti ?", "And then they waited...",
             "Unemployment fell by 5% in May and by 7% in June.", "Tickets cost $5 for children and $7 for adults.", "The R&D team met the Q&A team.",
             "Smith & Sons met Brown & Daughters.", "The bridge was opened in 1932.[12]", "It closed in 1980.[3][14]"]
    junk = ["ferry!! harbour!! island!!", "ferry%%% harbour%%% island%%%.", "Weather and sport", "Read more|", "ferry&&& harbour&&& island&&&.", "Home & Garden [12]"]
    rows = spark.createDataFrame([(t,) for t in clean + junk], "line string")
    assert [r.line for r in rows.where(line_passes(F.col("line"))).collect()] == clean


def test_no_rows_and_columns_of_the_same_name(documents, crowded):
    assert judge_documents(documents([])).count() == 0
    row = judge_documents(crowded([PROSE])).first()
    assert row.kept is True and row.version == "own version" and row.row == "own row"
