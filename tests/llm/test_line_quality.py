"""Line quality figures against a plain recount, and verdicts on small texts."""

import re
from collections import Counter

from stockwise.llm.line_quality import judge_lines

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The shipment left the depot on a cold morning and nobody noticed. "


def recount(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def figures(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed


def test_figures_of_documents(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        documents = spark.read.parquet(f"{folder}/documents.parquet")
        want = Counter((r.doc_id, *recount(r.text)) for r in documents.collect())
        assert Counter((r.doc_id, *figures(r)) for r in judge_lines(documents).collect()) == want


def test_odd_texts_and_verdicts(spark):
    prose = "\n".join(f"Paragraph {i} tells how item {i * 7} went from shelf {i * 3} to truck {i + 90}." for i in range(12))
    texts = {
        1: (None, False), 2: ("", False), 3: (" \n\t\x0b ", False), 4: ("a b c", False), 5: (prose, True), 6: (PROSE * 20, False),
        7: ("\n".join(f"Home{i} | Shop{i} | Cart{i} | Help{i} | About{i}" for i in range(30)), False),
        8: ("\n".join(f"BUY ITEM {i} NOW AND SAVE {i * 7} TODAY!!" for i in range(30)), False),
        9: (prose + "\nHome | Shop | Cart", True), 10: (" ".join(f"w{i % 20_011}x" for i in range(60_000)) + ".", False),
    }
    df = spark.createDataFrame([(k, t, 1) for k, (t, _) in texts.items()] + [(None, prose, 1)], "doc_id long, text string, n_words long")
    for row in judge_lines(df).collect():
        text, kept = texts.get(row.doc_id, (prose, True))
        assert figures(row) == recount(text) and row.kept == kept, row
    assert judge_lines(df.limit(0)).count() == 0
