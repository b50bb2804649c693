"""Stock that is promised, valued, replayed and recorded, on hand-worked rows and against unit-by-unit versions."""

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pytest

from stockwise.operators import promising, replay, valuation
from stockwise.plans.kpi_recording import SNAPSHOT, SnapshotTable, kpi_figures

QTY = "decimal(18,4)"
DAY = dt.date(2026, 6, 30)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_no_unit_is_promised_twice(spark):
    draw = random.Random(5)
    pairs = [("A", "00"), ("A", "01"), ("B", "00")]
    on_hand = {("A", "00"): 7, ("A", "01"): -6}
    dates = [None, day(-3), day(2), day(9)]
    lines = [("S", f"D{n:02}", n % 3, *draw.choice(pairs), draw.choice(dates), draw.randint(1, 5)) for n in range(40)]
    po = [(*draw.choice(pairs[:2]), 1, 2, f"P{n:02}", 1, draw.randint(1, 9), draw.choice(dates)) for n in range(14)]
    got = promising.order_promising(
        spark.createDataFrame([(*r[:6], D(r[6])) for r in lines], f"source_system string, document_no string, line_no int, item_no string, location_code string, shipment_date date, outstanding_quantity {QTY}"),
        spark.createDataFrame([(*k, D(q)) for k, q in on_hand.items()], f"item_no string, location_code string, qty_on_hand {QTY}"),
        spark.createDataFrame([(*r[:6], D(r[6]), r[7]) for r in po], f"item_no string, location_code string, document_type int, type int, po_no string, line_no int, outstanding_qty {QTY}, expected_receipt_date date"),
        "2026-06-30",
    )
    want = {}
    for pair in pairs:
        units = [(None, None)] * max(on_hand.get(pair, 0), 0)
        arriving = sorted((r for r in po if r[:2] == pair), key=lambda r: (r[7] is None, r[7] or DAY, r[4]))
        arriving = [(r[4], r[7]) for r in arriving for _ in range(r[6])]
        units += arriving[max(-on_hand.get(pair, 0), 0) :]
        for r in sorted((r for r in lines if r[3:5] == pair), key=lambda r: (r[5] is None, r[5] or DAY, r[1])):
            mine, units = units[: r[6]], units[r[6] :]
            bought = [u for u in mine if u[0]]
            ready = None if len(mine) < r[6] else DAY if not bought else bought[-1][1] and max(DAY, bought[-1][1])
            want[r[1]] = (len(mine) - len(bought), len(bought), r[6] - len(mine), bought[-1][0] if bought else None, ready)
    assert {r.document_no: (r.from_stock, r.from_po, r.short_qty, r.po_no, r.ready_date) for r in got.collect()} == want
    assert any(w[1] and w[4] is None and not w[2] for w in want.values()) and any(w[0] and w[1] for w in want.values())


def test_stock_is_what_came_in_last(spark):
    ledger = [  # A holds 10: all 4 of the newest day, and 6 of the day before, newest entries first
        (1, "A", None, "R1", None, 50), (2, "A", None, "R2", day(-200), 5), (3, "A", None, " R3", day(-200), 4),
        (4, "A", None, "R4", day(-1), 3), (5, "A", None, "R4", day(-1), 1), (6, "A", None, "X", day(0), -53),
        (7, "B", "00", "R5", None, 2), (8, "C", "00", "R5", day(0), 2), (9, "C", "00", "R5", day(0), -2),
    ]
    ledger = spark.createDataFrame([(n, "C1", i, p, d, w, D(q)) for n, i, p, d, w, q in ledger], f"entry_no long, company string, item_no string, location_code string, document_no string, posting_date date, quantity {QTY}")
    receipts = [("receipt", "R3 ", "A", D(3)), ("receipt", "R3", "A", D(2)), ("return", "R2", "A", D(99)), ("receipt", "R4", "A", D(0))]
    receipts = spark.createDataFrame(receipts, f"doc_kind string, document_no string, item_no string, direct_unit_cost {QTY}")
    items = spark.createDataFrame([("A", D(10))], f"item_no string, unit_cost {QTY}")
    got = valuation.fifo_stock_valuation(ledger, receipts, items, "2026-06-30")
    assert {r.item_no: tuple(r)[1:] for r in got.collect()} == {
        "A": (None, 10, day(-200), 6, 4 * 10 + 4 * 3 + 2 * 10, 100),
        "B": ("00", 2, None, 2, 0, 0),
    }


def replayed_by_hand(demand, reorder_point, order_qty, lead):
    stock, orders, placed, short, served, left = max(reorder_point + order_qty, 0), [], 0, 0, 0, 0
    for today, wanted in enumerate(demand):
        stock += sum(q for due, q in orders if due == today)
        orders = [o for o in orders if o[0] > today]
        sold = min(stock, wanted)
        stock, served, short, left = stock - sold, served + sold, short + (sold < wanted), left + stock - sold
        position, ordered = stock + sum(q for _, q in orders), 0
        while position + ordered <= reorder_point:
            ordered += order_qty
        if ordered:
            orders.append((today + lead, ordered))
            placed += 1
    return [sum(demand), served, short, placed, left]


def test_replay_equals_one_pair_at_a_time():
    draw = np.random.default_rng(3)
    demand = draw.integers(0, 30, (60, 50)) * draw.integers(0, 2, (60, 50))
    point, size, lead = draw.integers(-20, 80, 60), draw.integers(1, 40, 60), draw.integers(1, 70, 60)
    want = [replayed_by_hand(*(x.tolist() for x in row)) for row in zip(demand, point, size, lead)]
    assert replay.replay(demand, point, size, lead).to_numpy().tolist() == want


def test_replay_of_a_plan(spark):
    plan = [("A", None, 5, 2.00004, 1.5), ("B", "00", 5, 1.0, 1.0)]
    plan = spark.createDataFrame(plan, "item_no string, location_code string, lead_days int, reorder_point double, order_qty double")
    usage = [("A", None, day(-1), D(2)), ("A", None, day(-1), D("0.5")), ("A", None, day(0), D(3)), ("A", None, day(-2), D(-4)), ("A", "00", day(0), D(9))]
    usage = spark.createDataFrame(usage, f"item_no string, location_code string, posting_date date, usage_qty {QTY}")
    a, b = replay.replenishment_replay(plan, usage, "2026-06-30", days=4).orderBy("item_no").collect()
    # 3.5 for two days, then 1.0 (an order of 1.5), then nothing is left of 3 wanted.
    assert tuple(a)[2:4] == (D("5.5"), D("3.5")) and a.fill_rate_pct == pytest.approx(350 / 5.5)
    assert (a.stockout_days, a.orders_placed, a.mean_stock) == (1, 2, 2.0)
    assert tuple(b)[2:] == (0, 0, None, 0, 0, 2.0)


def test_figures_come_from_rows_not_averages(spark):
    times = spark.createDataFrame([("P1", "00", True, -1), ("P1", "00", False, 4), ("P2", "00", True, 0), ("P3", None, None, None)], "po_no string, location_code string, on_time boolean, days_variance int")
    status = spark.createDataFrame([("P1", "00", False, D(0), D(0)), ("P2", "00", False, D(4), D(3))], f"po_no string, location_code string, is_late boolean, quantity {QTY}, qty_received {QTY}")
    headers = spark.createDataFrame([("P1", 1, "AB"), ("P2", 1, "CD"), ("P1", 2, "ZZ")], "po_no string, document_type int, purchaser_code string")
    dead = spark.createDataFrame([("00", 1, D(5)), (None, 2, D(6)), ("01", 0, D(0))], f"location_code string, overstock_items long, overstock_value {QTY}")
    got = {(r.kpi_key, r.location_code, r.buyer): r.actual for r in kpi_figures(times, status, headers, dead).collect()}
    on_time = {k[1:]: v for k, v in got.items() if k[0] == "ON_TIME_PCT"}
    assert on_time == {("00", "AB"): 50, ("00", "CD"): 100, ("00", None): pytest.approx(200 / 3), (None, None): pytest.approx(200 / 3)}
    assert {k[1:]: v for k, v in got.items() if k[0] == "FILL_RATE_PCT"} == {("00", "CD"): 75, ("00", None): 75, (None, None): 75}
    assert got["DAYS_VARIANCE", None, None] == 1 and got["LATE_PO_LINES", "00", "AB"] == 0 and ("LATE_PO_LINES", "", "") not in got
    assert {k[1:]: v for k, v in got.items() if k[0] == "OVERSTOCK_VALUE"} == {("00", None): 5, ("", None): 6, (None, None): 11}


def test_a_rerun_replaces_its_date_only(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "kpis"))
    assert table.read().isEmpty()

    def rows(*found):
        return spark.createDataFrame([(when, "00", None, "K", value, None) for when, value in found], SNAPSHOT)

    table.record(rows((day(-1), 1.0), (day(0), 2.0)))
    table.record(rows((day(0), 3.0)), "2026-06-30")
    assert sorted((r.snapshot_date, r.actual) for r in table.read().collect()) == [(day(-1), 1.0), (day(0), 3.0)]
    assert [r.actual for r in table.read("2026-06-30").collect()] == [3.0]
    table.record(rows(), "2026-06-30")
    assert [r.actual for r in table.read().collect()] == [1.0]
