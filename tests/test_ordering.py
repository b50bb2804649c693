"""Purchase proposals and the planning table on hand-worked rows."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest

from stockwise.operators import ordering
from stockwise.operators.state import PlanningParameters
from stockwise.plans.planning_table import planning_table

QTY = "decimal(18,4)"
ITEM = "item_no string, vendor_no string, unit_cost decimal(18,4), order_multiple decimal(18,4), lead_time_calc string, item_category_code string, blocked boolean"


def test_each_quantity_counts_once(spark):
    on_hand = spark.createDataFrame([("A", "00", D(10)), ("B", None, D(-2))], f"item_no string, location_code string, qty_on_hand {QTY}")
    po = [("A ", "00", 1, 2, D(3)), ("A", "00", 1, 2, D(4)), ("A", "00", 2, 2, D(50)), ("A", "00", 1, 1, D(60)), ("C", "00", 1, 2, D(5))]
    po_lines = spark.createDataFrame(po, f"item_no string, location_code string, document_type int, type int, outstanding_qty {QTY}")
    lines = spark.createDataFrame([("A", "00", D(6)), ("A", "00", D(1)), ("B", None, D(9))], f"item_no string, location_code string, outstanding_quantity {QTY}")
    position = ordering.stock_position(on_hand, po_lines, lines)
    got = {(r.item_no, r.location_code): (r.on_hand, r.open_po, r.open_demand) for r in position.collect()}
    assert got == {("A", "00"): (10, 7, 7), ("B", None): (-2, 0, 9), ("C", "00"): (0, 5, 0)}

    plan = [("A", "00", 10.0, 14.5), ("B", None, 0.0, 4.0), ("C", "00", 4.9, 9.0), ("D", "00", 0.0, 1.0), ("E", "00", 1.0, 3.0)]
    plan = spark.createDataFrame(plan, "item_no string, location_code string, reorder_point double, max_qty double")
    items = [("A", "V1", D(2), D(4), "", "", False), ("B", " ", None, D(0), "", "", False)]
    excluded = spark.createDataFrame([("E", "00"), ("A", None)], "item_no string, location_code string")
    proposal = ordering.purchase_proposal(plan, position, spark.createDataFrame(items, ITEM), excluded)
    # A stands at 10 and needs two packs of 4 to pass 14.5; B stands at -11; C is above its reorder point; D has nothing.
    assert {r.item_no: (r.vendor_no, r.order_qty, r.amount) for r in proposal.collect()} == {"A": ("V1", 8.0, 16.0), "B": (None, 15.0, 0.0), "D": (None, 1.0, 0.0)}


@pytest.fixture(scope="module")
def small_tables(spark):
    day = dt.date(2026, 6, 20)
    old = dt.date(2025, 9, 1)
    rows = [
        ("A", "00", "Purchase", day, D(400)), ("A", "00", "Sale", day, D(-100)), ("A", "00", "Sale", old, D(-60)),
        ("B", "00", "Sale", day, D(-10)), ("B", "00", "Purchase", old, D(40)), ("C", None, "Purchase", old, D(5)),
    ]
    ledger = [(i, "C1", item, place, when, kind, f"D{i}", "", qty) for i, (item, place, kind, when, qty) in enumerate(rows)]
    ledger = spark.createDataFrame(
        ledger, f"entry_no long, company string, item_no string, location_code string, posting_date date, entry_type string, document_no string, source_no string, quantity {QTY}"
    )
    items = [("A", "V1", D(3), D(0), "4D", "PIPE", False), ("B", "V1", D(2), D(0), "", "PIPE", False), ("C", "V1", D(1), D(0), "", "", False)]
    supplement = spark.createDataFrame(
        [("A", None, None, None, None, None, None, " DO NOT stock", D(12), [("00", None, "by hand")]), ("B", True, False, True, False, True, 3, "", D(0), [])],
        "item_no string, returnable boolean, non_cancellable boolean, customer_contract boolean, drop_ship_only boolean, space_available boolean,"
        f" customer_count int, stocking_override string, box_qty {QTY}, decisions array<struct<location_code:string,excluded:boolean,reason:string>>",
    )
    return ledger, spark.createDataFrame(items, ITEM), supplement


def planned(tables, **changed):
    table = planning_table(*tables, replace(PlanningParameters(), **changed))
    return {r.item_no: r.asDict() for r in table.collect()}


def test_planning_table_rows(small_tables):
    got = planned(small_tables)
    adu = 100 / (182 * 252 / 365)
    a, b, c = got["A"], got["B"], got["C"]
    assert a["adu"] == pytest.approx(adu) and a["abc_class"] == "A" and a["reorder_point"] == pytest.approx(adu * 14)
    assert a["order_qty"] == 12 and a["recommendation"] == "Do not stock"  # one box holds more than ten days' usage
    assert a["excluded"] and a["exclude_reason"] == "by hand" and not a["aging_flag"]
    assert b["recommendation"] == "Stock (contract)" and b["abc_class"] == "B" and not b["excluded"]
    assert c["abc_class"] is None and c["order_qty"] is None and c["location_code"] is None
    assert c["aging_flag"] and c["overstock_flag"] and c["excluded"] and c["exclude_reason"] == "no category"


@pytest.mark.parametrize(
    "changed,item,columns",
    [
        ({"ile_lookback_days": 365}, "A", {"adu", "safety_stock", "reorder_point", "max_qty"}),
        ({"ss_days_a": 12}, "A", {"safety_stock", "reorder_point", "max_qty"}),
        ({"order_freq_a": 90}, "A", {"order_qty", "max_qty"}),
        ({"one_bin_adu_threshold": 0.01}, "A", {"system_type"}),
        ({"abc_b_threshold": 0.5, "abc_a_threshold": 0.4}, "B", {"abc_class", "safety_stock", "reorder_point", "order_qty", "max_qty"}),
        ({"min_order_qty_floor": 7}, "B", {"order_qty", "max_qty"}),
        ({"aging_overstock_multiplier": 1.0}, "A", {"overstock_flag"}),
        ({"aging_no_movement_days": 5}, "B", {"aging_flag"}),
    ],
)
def test_a_parameter_changes_what_depends_on_it(small_tables, changed, item, columns):
    before, after = planned(small_tables)[item], planned(small_tables, **changed)[item]
    assert {c for c in before if before[c] != after[c]} == columns
