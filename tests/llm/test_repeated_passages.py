"""Removal of repeated passages against a search over all windows."""

import re
from collections import Counter

import numpy as np
import pytest

from stockwise.llm import repeated_passages
from stockwise.llm.repeated_passages import WINDOW, remove_repeats, repeated_anchors, repeated_starts
from stockwise.llm.words import hash_all_words


def brute_force(rows):
    """Kept words of each row; rows in order, none twice."""
    seen, out = set(), []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                covered.update(range(i, i + WINDOW))
            seen.add(window)
        out.append((doc_id, len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_dir, folder):
    documents = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    want = brute_force(sorted((r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()) if folder != "odd" else sorted(((r.doc_id, r.text) for r in documents.collect()), key=lambda r: r[0]))
    assert Counter(map(tuple, remove_repeats(documents).collect())) == want


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    loop = "la " * 45
    rows = [(1, passage + " one"), (2, "x y " + passage), (3, None), (4, ""), (5, loop), (6, " ".join(f"p{i}" for i in range(19))), (None, "z " + passage)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_words")
    assert Counter(map(tuple, remove_repeats(df).collect())) == brute_force(rows)
    twice = remove_repeats(df.where("doc_id = 1").union(df.where("doc_id = 1"))).collect()
    assert [r.n_removed for r in twice] == [0, 0]
    assert remove_repeats(df.limit(0)).count() == 0


@pytest.mark.parametrize("groups", [1, 13])
def test_a_row_for_each_text(spark, monkeypatch, groups):
    monkeypatch.setattr(repeated_passages, "WINDOWS_AT_ONCE", 50)
    passage = " ".join(f"p{i}" for i in range(60))
    documents = spark.createDataFrame([(i, 0, f"x{i} " * (i % 3) + passage) for i in range(9)] + [(9, 0, "alone")], "doc_no long, text_no long, text string").coalesce(1)
    rows = repeated_starts(documents, repeated_anchors(documents), groups).collect()
    assert {r.doc_no: np.frombuffer(r.starts, np.uint32).tolist() for r in rows} == {i: [i % 3 + k for k in range(41)] for i in range(1, 9)}
    assert len(rows) == 8


def test_word_hashes():
    texts = ["a b a", None, "", "\x00a a\x00\x0b\x1ca\u00a0b\r\n", "ab ba " + "ab" * 40 + " " + "ba" * 40 + " b", "\t"]
    hashes, counts = hash_all_words(texts)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert counts.tolist() == [len(w) for w in words]
    assert len(set(zip(sum(words, []), hashes.tolist()))) == len(set(sum(words, []))) == len(set(hashes.tolist()))
