"""Approximate and distributed operators against brute-force answers."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockwise.operators import purchasing, quality
from stockwise.operators.ranking import global_row_number, segmented_rank
from stockwise.sources import read_table


def test_customer_reach_within_five_percent(spark, sf001):
    ledger = read_table(spark, sf001, "item_ledger")
    got = {r["item_no"]: r["customers"] for r in quality.item_customer_reach(ledger).collect()}
    sales = ledger.filter(
        F.lower(F.trim("entry_type")).isin("sale", "1") & (F.coalesce(F.trim("source_no"), F.lit("")) != "")
    )
    exact = {r["item_no"]: r["n"] for r in sales.groupBy("item_no").agg(F.count_distinct(F.trim("source_no")).alias("n")).collect()}
    assert set(got) == set(exact)
    for item, n in exact.items():
        if n < 100:
            assert got[item] == n
        else:
            assert abs(got[item] - n) <= 0.05 * n


def test_customer_reach_sketch_path(spark):
    # Made-up sales rows: one item with more customers than its sketch holds.
    rows = [(i, "HOT", "Sale", f"C{i:05d}") for i in range(30000)] + [(90000 + i, "COLD", "1", f"C{i % 7}") for i in range(50)]
    led = spark.createDataFrame(rows, "entry_no long, item_no string, entry_type string, source_no string")
    got = {r["item_no"]: r["customers"] for r in quality.item_customer_reach(led).collect()}
    assert got["COLD"] == 7
    assert abs(got["HOT"] - 30000) <= 1500


def test_lead_time_quantiles_rank_error(spark, sf001):
    olt = purchasing.load_observed_lead_times(spark, sf001, "2026-06-30")
    got = {r["vendor_no"]: r for r in purchasing.lead_time_quantiles(olt).collect()}
    for vendor, vals in olt.groupBy("vendor_no").agg(F.sort_array(F.collect_list("actual_lt_days")).alias("v")).collect():
        n = len(vals)
        r = got[vendor]
        assert r["rows"] == n
        for q, key in ((0.5, "p50"), (0.9, "p90")):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[key]]
            assert any(abs(k - target) <= max(0.01 * n, 1) for k in ranks)


@pytest.mark.parametrize("partitions", [7, None])
def test_segmented_rank_equals_window(spark, partitions):
    rows = [(f"L{i % 3}" if i % 11 else None, f"I{i:04d}", float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "loc string, item string, v double")
    got = segmented_rank(df, ["loc"], [F.desc("v"), F.asc("item")], "rk", value="v", before_name="before", partitions=partitions)
    w = Window.partitionBy("loc").orderBy(F.desc("v"), F.asc("item"))
    want = df.select(
        "loc", "item", F.row_number().over(w).alias("rk"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("before"),
    )
    a = sorted((r["item"], r["rk"], r["before"]) for r in got.collect())
    b = sorted((r["item"], r["rk"], r["before"]) for r in want.collect())
    assert a == b


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    got = global_row_number(df, [F.asc("k")], "pos", partitions=5).collect()
    assert sorted(r["pos"] for r in got) == list(range(1, 1001))
    assert all(r["pos"] == r["k"] + 1 for r in got)


def test_segmented_lag_equals_window_with_a_hot_group(spark):
    from stockwise.operators.ranking import segmented_lag

    # A third of the rows belong to one document, so its history spans partitions.
    rows = [("HOT" if i % 3 == 0 else f"D{i % 17}", i, (i * 13) % 7 if i % 5 else None) for i in range(900)]
    df = spark.createDataFrame(rows, "doc string, seq int, v int")
    got = segmented_lag(df, ["doc"], ["seq"], ["v"], partitions=6)
    w = Window.partitionBy("doc").orderBy("seq")
    want = df.withColumn("prev_v", F.lag("v").over(w))
    a = sorted(((r["doc"], r["seq"], r["prev_v"]) for r in got.collect()), key=lambda t: (t[0], t[1]))
    b = sorted(((r["doc"], r["seq"], r["prev_v"]) for r in want.collect()), key=lambda t: (t[0], t[1]))
    assert a == b
    parts = df.repartitionByRange(6, "doc", "seq").filter("doc = 'HOT'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
