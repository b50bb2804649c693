"""Near-duplicate classes against a comparison of all pairs that share a shingle."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stockwise.llm import near_duplicates
from stockwise.llm.near_duplicates import keep_one_of_each, near_duplicate_classes


def similar_pairs(texts):
    """Pairs of ids whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    sets, having = {}, defaultdict(list)
    for i, text in texts.items():
        words = (text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for j, n in Counter(j for s in sets[i] for j in having[s]).items():
            if n >= 0.8 * (len(sets[i]) + len(sets[j]) - n):
                yield i, j
        for s in sets[i]:
            having[s].append(i)


def test_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents).collect()}
    texts = {r.doc_id: r.text for r in documents.collect()}
    pairs = list(similar_pairs(texts))
    assert pairs and all(classes[i] == classes[j] for i, j in pairs)
    linked = {i for pair in pairs for i in pair}
    assert all(i == c for i, c in classes.items() if i not in linked)


def test_odd_rows(spark):
    words = random.Random(3).choices([f"w{i}" for i in range(5000)], k=400)
    near = words[:200] + ["changed"] + words[201:]
    rows = [(5, " ".join(words)), (3, " ".join(near)), (3, " ".join(near)), (None, " ".join(words)), (7, None), (8, ""), (9, "two words"), (10, "two words"), (11, "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as class_id")
    got = Counter((r.doc_id, r.class_id) for r in near_duplicate_classes(df).collect())
    assert got == Counter({(5, 3): 1, (3, 3): 2, (None, 3): 1, (7, 7): 1, (8, 7): 1, (9, 9): 1, (10, 9): 1, (11, 11): 1})
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 9, 11]
    assert near_duplicate_classes(df.limit(0)).count() == 0


def edited(words, places, mark):
    """``words`` with new ones at some places; each changes five shingles."""
    return [f"{mark}-{i}" if i in places else word for i, word in enumerate(words)]


def assert_similar_share_class(spark, texts):
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    pairs = list(similar_pairs(texts))
    assert pairs and [(i, j) for i, j in pairs if classes[i] != classes[j]] == []


def test_text_similar_to_one_member_of_a_group(spark):
    texts = {}
    for family in range(25):
        base = [f"f{family}-{i}" for i in range(404)]
        group = [edited(base, {6 + 7 * k}, f"copy{k}") for k in range(40)]
        link = edited(base, range(10, 80, 10), "link")
        last = edited(link, range(110, 180, 10), "last")  # similar to the link alone
        texts |= {family * 100 + i: " ".join(words) for i, words in enumerate([*group, link, last])}
    assert_similar_share_class(spark, texts)


def test_similar_texts_in_a_band_of_many_unlike(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "band_keys", lambda spark, text, weights: F.array(F.lit(1).cast("long")))
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    common, texts = [f"licence-{i}" for i in range(320)], {}
    for i in range(60):
        texts[i] = " ".join(common + [f"own{i}-{k}" for k in range(84)])
        if i % 5 == 0:
            texts[100 + i] = " ".join(edited(texts[i].split(), range(10, 80, 10), f"changed{i}"))
    assert_similar_share_class(spark, texts)
