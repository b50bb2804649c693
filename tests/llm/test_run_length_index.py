"""Removal of repeated strings against a search over all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from stockwise.llm import run_length_index
from stockwise.llm.run_length_index import LENGTH, RunLengthIndex, remove_repeated_strings, remove_repeated_strings_job, sort_suffixes


def brute_force(texts):
    """n_bytes, n_removed, n_spans and the kept bytes of each text."""
    texts = [(t or "").encode() for t in texts]
    times = Counter(hash(t[i : i + LENGTH]) for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        steps = np.zeros(len(t) + 1, int)
        for i in range(len(t) - LENGTH + 1):
            if times[hash(t[i : i + LENGTH])] > 1:
                steps[i] += 1
                steps[i + LENGTH] -= 1
        gone = np.concatenate([[0], np.cumsum(steps) > 0]).astype(int)
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        out.append((len(t), len(t) - len(kept), int((np.diff(gone) > 0).sum()), kept))
    return out


def results(cleaned):
    return sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cleaned.collect())


def expected(rows):
    return sorted((str(r[0]), *found) for r, found in zip(rows, brute_force([r[1] for r in rows])))


def test_suffix_order():
    chance = random.Random(5)
    for letters in (1, 2, 5):
        text = bytes(chance.randrange(letters) for _ in range(700))
        assert sort_suffixes(np.frombuffer(text, np.uint8)).tolist() == sorted(range(700), key=lambda i: text[i:])


def test_index_finds_long_matches_only():
    chance = random.Random(6)
    letters = lambda n: bytes(chance.choices(b"abcd", k=n))
    shared = letters(LENGTH + 57)
    texts = [letters(90) + shared, shared[1:] + letters(40), letters(900), shared[: LENGTH - 1] + b"z" + letters(500), shared[30 : 30 + LENGTH]]
    assert [r.tolist() for r in RunLengthIndex(texts).repeated()] == [[91, 90 + len(shared)], [0, len(shared) - 1], [], [], [0, LENGTH]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_dir, folder):
    documents = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    assert results(remove_repeated_strings(documents)) == expected([(r.doc_id, r.text) for r in documents.collect()])
    assert remove_repeated_strings_job(spark, f"{data_dir}/{folder}").columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]


def odd_rows():
    chance = random.Random(7)
    letters = lambda n: "".join(chance.choices("abc é", k=n))
    passage = letters(900)
    many = [(100 + i, letters(chance.randrange(300)) + passage[i % 7 :] + letters(chance.randrange(300))) for i in range(40)]
    return [(1, None), (2, ""), (3, "a" * 399), (3, "a" * 399), (4, "b" * 1500), (None, letters(700)), (5, "xyz" * 500), (6, passage[:450]), *many, many[3]]


@pytest.mark.parametrize("many", [run_length_index.MANY_STRETCHES, 5])
def test_odd_rows(spark, monkeypatch, many):
    monkeypatch.setattr(run_length_index, "MANY_STRETCHES", many)  # with 5, the passage's samples are compared string by string
    rows = odd_rows()
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as edges", "2 as n_bytes")
    assert results(remove_repeated_strings(table)) == expected(rows)
    assert remove_repeated_strings(table.limit(0)).count() == 0
