"""Loops in texts against a search over all periods."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwise.llm.word_loops import collapse_loops, find_loops, lyndon_lengths


def all_loops(words):
    """(start, length, period) of every loop, found by trying each period."""
    codes, found = np.unique(words, return_inverse=True)[1] if words else np.zeros(0), {}
    for period in range(1, len(words) // 4 + 1):
        differ = np.concatenate([[-1], np.flatnonzero(codes[period:] != codes[:-period]), [len(words) - period]])
        same = np.diff(differ) - 1
        for i in np.flatnonzero((same > 0) & (same + period >= max(6, 4 * period))).tolist():
            found.setdefault((int(differ[i]) + 1, int(same[i]) + period), period)  # the smallest period comes first
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda x: (x[0], x[2]))


def without_loops(words):
    dropped = {i for s, n, p in all_loops(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@given(st.lists(st.integers(0, 3), max_size=40))
@settings(max_examples=500, deadline=None)
def test_longest_lyndon_words(codes):
    def length(i):
        return next((j for j in range(i + 1, len(codes)) if codes[j:] <= codes[i:]), len(codes)) - i

    assert lyndon_lengths(codes) == [length(i) for i in range(len(codes))]


@given(st.lists(st.sampled_from("ab"), max_size=8), st.lists(st.sampled_from("abc"), min_size=1, max_size=9), st.integers(1, 40), st.lists(st.sampled_from("ab"), max_size=20))
@settings(max_examples=500, deadline=None)
def test_planted_loops(before, root, length, after):
    words = [w.encode() for w in before + (root * length)[:length] + after]
    assert find_loops(words) == all_loops(words)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_dir, folder):
    documents = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    want = Counter()
    for row in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        want[row.doc_id, len(words), tuple(all_loops(words)), without_loops(words)] += 1
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.loops)), r.collapsed_text) for r in collapse_loops(documents).collect()) == want


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "la " * 7), (3, "a b\n" * 4), (3, "a b\n" * 4), (4, " ".join(f"w{i % 700}" for i in range(3000)))]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as loops")
    got = sorted(((r.doc_id or 0, r.n_words, list(map(tuple, r.loops))) for r in collapse_loops(table).collect()), key=str)
    assert got == sorted([(1, 0, []), (2, 0, []), (0, 7, [(0, 7, 1)]), (3, 8, [(0, 8, 2)]), (3, 8, [(0, 8, 2)]), (4, 3000, [(0, 3000, 700)])], key=str)
    assert collapse_loops(table.limit(0)).count() == 0
