"""Word counts against a recount, and the class model on text it has not seen."""

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from stockwise.llm.class_model import CLASSES, ENDING_CLASSES, ending_class, place_words, score_documents


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), " "]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_dir, folder):
    documents = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    counts = Counter(w for i, t in texts.items() if not held_out(i) for w in words(t))
    total = sum(counts.values())
    rows = score_documents(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = words(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id), len(found), sum(w in counts for w in found), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in found))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_odd_rows(spark):
    rows = [(1, "A b"), (1, "A b"), (None, "b c"), (2, None), (3, ""), (4, "zz " * 30_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score")
    got = score_documents(df).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3, 3, 3, 30_001]
    assert all(r.score < 0 for r in got)
    assert score_documents(df.limit(0)).count() == 0


def test_probabilities_add_up(spark):
    """All texts together have a probability of 1; those of three words or more are too rare to matter here."""
    training = [""] * 3000 + ["a", "b", "a b", "c"]
    unseen = {ending_class(e.encode()): f"zz{e}" for e in map(chr, range(33, 127)) if e.lower() == e}
    assert len(unseen) == ENDING_CLASSES
    known = ["a", "b", "c", *unseen.values()]
    texts = ["", *known, *(f"{v} {w}" for v in known for w in known)]
    new = [i for i in range(5000) if held_out(i)][: len(texts)]
    old = [i for i in range(5000) if not held_out(i)][: len(training)]
    rows = spark.createDataFrame([*zip(old, training), *zip(new, texts)], "doc_id long, text string")
    scores = [r.score for r in score_documents(rows).collect() if r.held_out]
    assert len(scores) == len(texts) and 0.9999 < sum(10**s for s in scores) <= 1


def test_words_of_any_frequency_join_words_used_alike(spark):
    # Made-up texts: nouns stand between "the" and "runs", verbs between "they" and "home", each seen twice.
    nouns, verbs = ([f"{kind}{i}{e}" for i, e in enumerate("abcdefghij")] for kind in ("noun", "verb"))
    texts = ["the dog runs", "they walk home"] * 50 + [f"the {n} runs" for n in nouns] * 2 + [f"they {v} home" for v in verbs] * 2
    exchanged = {w: i for i, w in enumerate([b"the", b"runs", b"they", b"home", b" ", b"dog", b"walk"])}
    transitions = Counter()
    for text in texts:
        path = [exchanged.get(w.encode(), ending_class(w.encode())) for w in [" ", *words(text)]]
        transitions.update(zip(path, path[1:]))
    table = np.zeros((CLASSES, CLASSES))
    for pair, n in transitions.items():
        table[pair] = n
    placed = place_words(spark.createDataFrame([(t,) for t in texts], "text string"), exchanged, table)
    found = {bytes(r["word"]).decode(): r["class"] for r in placed.collect()}
    assert found == {n: exchanged[b"dog"] for n in nouns} | {v: exchanged[b"walk"] for v in verbs}
