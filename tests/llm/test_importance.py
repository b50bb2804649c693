"""Importance resampling on labelled documents that it has and has not seen."""

import random

from stockwise.llm.importance import select_by_importance


def test_rejects_unseen_bad_text_and_keeps_clean_text(spark):
    """The texts are made up for the test; 'grump' and 'sneer' stand for toxic words."""
    draw = random.Random(5)
    words = [f"word{i}" for i in range(300)]

    def text(kind):
        found = draw.choices(words, k=80)
        if kind == "toxic":
            found[::10] = draw.choices(["grump", "sneer"], k=8)
        return " ".join(f"{w}###" for w in found) if kind == "junk" else " ".join(found)

    kinds = {i: "toxic" if i % 10 == 0 else "junk" if i % 10 == 1 else "clean" for i in range(3000)}
    documents = spark.createDataFrame([(i, text(k), 0) for i, k in kinds.items()], "doc_id long, text string, log_weight int")
    labels = spark.createDataFrame([(i, int(k != "junk"), int(k == "toxic")) for i, k in kinds.items() if i % 3], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in select_by_importance(documents, labels).collect()}
    unseen = [i for i in kinds if i % 3 == 0]
    assert sum(i in kept for i in unseen if kinds[i] == "clean") >= 0.95 * sum(kinds[i] == "clean" for i in unseen)
    assert sum(i in kept for i in unseen if kinds[i] != "clean") <= 0.05 * sum(kinds[i] != "clean" for i in unseen)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "fine text"), (3, "fine text"), (None, "no id"), (4, "again " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1, 0), (None, 1, 0), (4, None, None)], "doc_id long, quality int, toxic int")
    assert sorted(r.doc_id or 0 for r in select_by_importance(df, labels).collect()) == [0, 3, 3, 4]
    assert select_by_importance(df, labels.limit(0)).count() == 4
    assert select_by_importance(df.limit(0), labels).count() == 0
