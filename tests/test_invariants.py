"""Invariants: splits add up, upserts are idempotent, and results do not
depend on how the input is partitioned."""

import math

import pytest
from pyspark.sql import functions as F

from stockwise.operators import backlog, inventory, masters, planning, quality, spend, purchasing
from stockwise.sources import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r[:2]))


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def test_accepted_plus_rejected_is_input(spark, odd_dir):
    ledger = read_table(spark, odd_dir, "item_ledger")
    audit = quality.reject_audit(ledger).agg(F.sum("row_count"), F.sum("rows_inserted"), F.sum("rows_rejected")).first()
    assert audit[0] == audit[1] + audit[2] == ledger.count()
    assert quality.load_ledger_batches(ledger).count() == audit[1]
    q = quality.quarantine_ledger_rows(ledger)
    assert q.filter("reason IS NULL").count() + q.filter("reason IS NOT NULL").count() == ledger.count()
    docs = quality.load_document_lines(
        read_table(spark, odd_dir, "purchase_line"), read_table(spark, odd_dir, "sales_line"), read_table(spark, odd_dir, "receipt_line")
    )
    got = {r["entity"]: r["loaded"] + r["rejected"] for r in docs.collect()}
    assert got["po_lines"] == read_table(spark, odd_dir, "purchase_line").count()
    assert got["sales_lines"] == read_table(spark, odd_dir, "sales_line").count()


def test_upserts_and_review_state_are_idempotent(spark, odd_dir):
    items = read_table(spark, odd_dir, "item_master")
    assert _rows(masters.upsert_items(items.unionByName(items))) == _rows(masters.upsert_items(items))
    vendors = read_table(spark, odd_dir, "vendor_master")
    assert _rows(masters.upsert_vendors(vendors.unionByName(vendors))) == _rows(masters.upsert_vendors(vendors))
    reviews = read_table(spark, odd_dir, "order_review")
    assert _rows(backlog.merge_review_state(reviews.unionByName(reviews))) == _rows(backlog.merge_review_state(reviews))


def test_monthly_movement_adds_up_to_on_hand_for_dated_rows(spark, odd_dir):
    ledger = read_table(spark, odd_dir, "item_ledger").filter(F.col("posting_date").isNotNull())
    check = inventory.rollup_on_hand_check(inventory.quantity_on_hand(ledger), inventory.monthly_demand(ledger))
    assert check.count() == 0


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    def tables(n):
        return {t: read_table(spark, sf001, t).repartition(n) for t in ("item_ledger", "item_master", "sales_line", "receipt_line", "po_archive", "value_entry")}

    a, b = tables(parts), tables(3)
    for build in (
        lambda t: inventory.quantity_on_hand(t["item_ledger"]),
        lambda t: masters.upsert_items(t["item_master"]),
        lambda t: backlog.open_order_lines(t["sales_line"]),
        lambda t: planning.abc_classes(planning.daily_usage(t["item_ledger"]), masters.upsert_items(t["item_master"])),
        lambda t: spend.spend_reconciliation(
            purchasing.observed_lead_time_load(t["receipt_line"], t["po_archive"], t["item_ledger"]), t["value_entry"]
        ),
    ):
        _close(_rows(build(a)), _rows(build(b)))
