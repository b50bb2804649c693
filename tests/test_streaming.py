"""Streams over files that arrive in several runs: restarts neither lose
nor double-count rows, and a replayed micro-batch leaves one copy."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockwise.operators.inventory import monthly_demand, quantity_on_hand
from stockwise.sources import read_table
from stockwise.streaming.changelog import ChangeLogSink, compact_changes, folder_stream, run_available
from stockwise.streaming.streams import (
    monthly_demand_current,
    monthly_demand_reduce,
    monthly_demand_sums,
    on_hand_current,
    on_hand_reduce,
    on_hand_sums,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_on_hand_and_monthly_survive_restarts(spark, sf001, tmp_path):
    ledger = read_table(spark, sf001, "item_ledger")
    # Arrival order: files cut by extract time, so later files carry late postings.
    cut = ledger.withColumn("part", F.ntile(3).over(Window.orderBy("extracted_at", "entry_no")))
    inbox = tmp_path / "inbox"
    for k in (1, 2, 3):
        cut.filter(F.col("part") == k).drop("part").coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
    schema = ledger.schema
    ck_oh, ck_md = str(tmp_path / "ck_oh"), str(tmp_path / "ck_md")
    log_oh, log_md = str(tmp_path / "log_oh"), str(tmp_path / "log_md")

    def land(k):
        src = tmp_path / f"part{k}"
        for f in src.glob("*.parquet"):
            inbox.mkdir(exist_ok=True)
            f.rename(inbox / f"part{k}-{f.name}")

    land(1)
    land(2)
    run_available(folder_stream(spark, str(inbox), schema, 1), log_oh, ck_oh, on_hand_sums)
    run_available(folder_stream(spark, str(inbox), schema, 1), log_md, ck_md, monthly_demand_sums)
    snap_oh, snap_md = str(tmp_path / "snap_oh"), str(tmp_path / "snap_md")
    compact_changes(spark, log_oh, snap_oh, on_hand_reduce)
    compact_changes(spark, log_md, snap_md, monthly_demand_reduce)
    land(3)
    for _ in range(2):
        run_available(folder_stream(spark, str(inbox), schema, 1), log_oh, ck_oh, on_hand_sums)
        run_available(folder_stream(spark, str(inbox), schema, 1), log_md, ck_md, monthly_demand_sums)
    assert _rows(on_hand_current(spark, log_oh)) == _rows(quantity_on_hand(ledger))
    assert _rows(monthly_demand_current(spark, log_md)) == _rows(monthly_demand(ledger))
    # Reads from the snapshot plus newer batches agree with the whole log.
    assert _rows(on_hand_current(spark, log_oh, snap_oh)) == _rows(quantity_on_hand(ledger))
    assert _rows(monthly_demand_current(spark, log_md, snap_md)) == _rows(monthly_demand(ledger))
    compact_changes(spark, log_oh, snap_oh, on_hand_reduce)
    assert _rows(on_hand_current(spark, log_oh, snap_oh)) == _rows(quantity_on_hand(ledger))


def test_replayed_batch_leaves_one_copy(spark, tmp_path):
    sink = ChangeLogSink(str(tmp_path / "log"))
    batch = spark.createDataFrame([("A", 1)], "k string, v int")
    sink(batch, 0)
    sink(batch, 1)
    sink(batch, 1)
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2


def test_older_postings_that_arrive_last_still_count(spark, sf001, tmp_path):
    ledger = read_table(spark, sf001, "item_ledger")
    inbox, log, checkpoint = (str(tmp_path / name) for name in ("inbox", "log", "checkpoint"))
    for company in ("company = 'C1'", "company <> 'C1'"):  # the live company first, then the legacy ones
        ledger.filter(company).coalesce(1).write.mode("append").parquet(inbox)
        run_available(folder_stream(spark, inbox, ledger.schema), log, checkpoint, monthly_demand_sums)
    assert _rows(monthly_demand_current(spark, log)) == _rows(monthly_demand(ledger))
