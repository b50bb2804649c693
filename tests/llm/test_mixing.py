"""The mix meets its targets, repeats nothing more than twice and is the same on each run."""

import re
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from stockwise.llm import mixing
from stockwise.llm.mixing import mix_sources, mixed_documents, schedule


def targets(sizes):
    """Targets by sharing, capping and sharing the rest again until none is above its most."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    fixed, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 2 * sizes[s]}
        if not over:
            return fixed | {s: level * weights[s] for s in free}
        fixed |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return fixed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_dir, folder):
    documents = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    source = {r.doc_id: r.source for r in documents.collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in documents.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    want = targets(sizes)
    rows = mix_sources(documents).collect()
    assert len(rows) == len(source)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    for s, words in want.items():
        assert taken[s] == pytest.approx(words, rel=0.01, abs=20)
    assert sorted(map(tuple, mix_sources(documents.repartition(7)).collect())) == sorted(map(tuple, rows))


def test_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "d e", None), (2, None, "x"), (3, "", "empty"), (4, "w " * 5000, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as taken")
    got = mix_sources(df).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 2, 3, 3, 5000]
    assert all(r.taken <= 2 * r["size"] for r in got)
    assert mix_sources(df.limit(0)).count() == 0
    assert [r.taken for r in mix_sources(df.where("doc_id = 3")).collect()] == [0]


def test_small_sources_beside_a_large_one(spark):
    small = spark.range(40).select("id", F.concat(F.lit("site"), "id").alias("source"), (F.col("id") % 9 + 1).cast("int").alias("n"))
    large = spark.range(100, 120).select("id", F.lit("large").alias("source"), F.lit(200_000).alias("n"))
    documents = small.union(large).select(F.col("id").alias("doc_id"), "source", F.expr("repeat('w ', n)").alias("text"))
    rows = mix_sources(documents).collect()
    assert len(rows) == 60
    assert all(r.taken == pytest.approx(r.target, abs=1) for r in rows if r.doc_id < 100)
    assert sum(r.taken for r in rows if r.doc_id >= 100) == pytest.approx(max(r.target for r in rows), abs=1)


def test_every_stretch_of_the_schedule_holds_each_source_near_its_weight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_WORDS", 100)
    words = {0: 30_000, 1: 9_950, 2: 60_010, 3: 1, 4: 0}
    rows = schedule(spark.createDataFrame(list(words.items()), "place int, words long")).collect()
    in_order = [r.place for r in sorted(rows, key=lambda r: r.slot)]
    assert sorted(r.slot for r in rows) == list(range(300 + 100 + 601 + 1))  # every slot is taken once
    for place, blocks in {0: 300, 1: 100, 2: 601, 3: 1}.items():
        own = sorted((r.slot, r.block) for r in rows if r.place == place)
        assert [block for _, block in own] == list(range(blocks))  # the n-th slot takes the n-th block
        for length in (20, 100, 500):
            for start in range(0, len(in_order) - length, 7):
                assert abs(in_order[start : start + length].count(place) - length * blocks / len(in_order)) < 4


def test_documents_come_in_the_order_of_their_slots(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_WORDS", 50)
    rows = [(i, "w " * (i % 7 + 1), "ab"[i % 3 == 0], "x") for i in range(600)] + [(None, "one", "a", "x"), (601, None, "a", "x"), (602, " ", None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string").selectExpr("*", "1 as slot", "2 as mixed_id")
    mixed = mixed_documents(documents).collect()
    assert mixed_documents(documents).columns == documents.columns
    slots = {r.doc_id: r for r in mix_sources(documents).collect()}
    times = {i: sum(r.doc_id == i for r in mixed) for i in slots}
    assert all(abs(times[i] * r["size"] - r.taken) <= r["size"] / 2 for i, r in slots.items()) and times[601] == times[602] == 0
    firsts = list(dict.fromkeys(r.doc_id for r in mixed if times[r.doc_id] == 1))
    assert [slots[i].first_slot for i in firsts] == sorted(slots[i].first_slot for i in firsts)
    assert mixed_documents(documents.limit(0)).count() == 0
