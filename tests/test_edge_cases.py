"""Hand-built boundary cases for the loading rules and the operators."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockwise.functions import decode_entry_type, lenient_date, lenient_flag, lenient_number
from stockwise.operators import backlog, inventory, masters, purchasing, spend


def test_lenient_number_flag_date_and_entry_type(spark):
    rows = [("1,234.5",), ("",), ("abc",), ("yes",), ("1",), ("Y",), ("1.0",), ("03/04/2024",), ("13/04/2024",),
            ("45292",), ("nan",), ("1/5/2024 0:00",), ("5",), ("Sale",), ("9",), ("sale ",), (None,)]
    df = spark.createDataFrame(rows, "v string").select(
        "v", lenient_number("v").alias("n"), lenient_flag("v").alias("f"), lenient_date("v").alias("d"),
        decode_entry_type("v").alias("t"),
    )
    got = {r["v"]: r for r in df.collect()}
    assert got["1,234.5"]["n"] == D("1234.5")
    assert got[""]["n"] == 0 and got["abc"]["n"] == 0
    assert got["yes"]["f"] and got["1"]["f"] and not got["Y"]["f"] and not got["1.0"]["f"]
    assert got["03/04/2024"]["d"] == dt.date(2024, 3, 4)
    assert got["13/04/2024"]["d"] == dt.date(2024, 4, 13)
    assert got["45292"]["d"] == dt.date(2024, 1, 1)
    assert got["nan"]["d"] is None and got["1/5/2024 0:00"]["d"] is None
    assert got["5"]["t"] == "Consumption" and got["Sale"]["t"] == "Sale" and got["9"]["t"] == "9"
    assert got["sale "]["t"] == "Sale" and got[None]["t"] is None


def _ledger(spark, rows):
    return spark.createDataFrame(
        rows, "entry_no long, item_no string, location_code string, posting_date date, entry_type string, quantity decimal(18,4)"
    )


def test_zero_balance_dropped_and_monthly_counts(spark):
    d = dt.date(2026, 1, 5)
    led = _ledger(spark, [(1, "A", "00", d, "0", D(5)), (2, "A", "00", d, "1", D(-5)), (3, "B", None, None, "1", D(2))])
    assert inventory.quantity_on_hand(led).filter("item_no = 'A'").count() == 0
    m = inventory.monthly_demand(led.withColumn("entry_type", F.lit("Sale"))).collect()
    assert len(m) == 1 and m[0]["qty_signed"] == 0 and m[0]["qty_abs"] == 10 and m[0]["txn_count"] == 2


def test_upsert_items_last_and_first_win(spark):
    # Made-up extract rows for the test: the same item in two files.
    cols = ["file_name", "row_no", "item_no", "description", "base_uom", "unit_cost", "standard_cost", "unit_price",
            "vendor_no", "blocked", "lead_time_calc", "item_category_code", "qty_on_hand", "reorder_point",
            "safety_stock_qty", "order_multiple", "last_date_modified"]
    r1 = ["Items_C1_20260101.csv", 1, " X1 ", "old", "EA", "1", "1", "10", "V1", "No", "5D", "P", "1", "0", "0", "0", ""]
    r2 = ["Items_C1_2026_01_02.csv", 1, "X1", "new", "BX", "2", "2", "20", "V2", "No", "5D", "P", "2", "0", "0", "0", ""]
    r3 = ["Items_C1_20260103.csv.partial", 1, "X1", "partial", "BX", "9", "9", "90", "V9", "No", "5D", "P", "9", "0", "0", "0", ""]
    raw = spark.createDataFrame([r3, r2, r1], ", ".join(f"{c} {'int' if c == 'row_no' else 'string'}" for c in cols))
    (row,) = masters.upsert_items(raw).collect()
    assert row["unit_cost"] == 2 and row["unit_price"] == 10 and row["description"] == "new" and row["base_uom"] == "EA"


def test_po_line_status_promise_fallback_and_late_today(spark):
    hdr = spark.createDataFrame(
        [("P1", 1, "V1", dt.date(2026, 1, 10), dt.date(2026, 1, 5), dt.date(2026, 1, 20), "", "00", "B", "Open")],
        "po_no string, document_type int, vendor_no string, order_date date, expected_date date, requested_date date,"
        " vendor_order_no string, location_code string, purchaser_code string, status string",
    )
    line = spark.createDataFrame(
        [("P1", 1, 10000, 2, "I1", "00", D(5), D(4), D(3), D(1), None, D(7), False, None)],
        "po_no string, document_type int, line_no int, type int, item_no string, location_code string,"
        " quantity decimal(18,4), qty_received decimal(18,4), qty_invoiced decimal(18,4), outstanding_qty decimal(18,4),"
        " direct_unit_cost decimal(18,4), unit_cost_lcy decimal(18,4), drop_shipment boolean, expected_receipt_date date",
    )
    (r,) = purchasing.po_line_status(hdr, line, "2026-01-20").collect()
    assert r["promised_date"] == dt.date(2026, 1, 20) and r["is_late"] and r["days_late"] == 0
    assert r["unconfirmed"] and r["unit_cost"] == 7 and r["rni_value"] is None


def test_receipt_spend_fan_out(spark):
    rows = spark.createDataFrame(
        [("R1", "I1", "V1", D(2), D(10)), ("R1", "I1", "V1", D(3), D(8))],
        "receipt_no string, item_no string, vendor_no string, qty_received decimal(18,4), unit_cost decimal(18,4)",
    )
    f = spend.duplication_factor(rows).collect()[0]
    assert f["dup_factor"] == 2.0
    assert spend.receipt_spend(rows).collect()[0]["raw_spend"] == 44
    assert spend.dedup_spend(rows).collect()[0]["dedup_spend"] == 30


def test_open_amount_and_shared_stock(spark):
    amounts = spark.createDataFrame([(D(100), D(1), D(3)), (D(100), D(1), D(0))], "a decimal(18,4), o decimal(18,4), q decimal(18,4)")
    got = [r[0] for r in amounts.select(backlog.open_amount(F.col("a"), F.col("o"), F.col("q"))).collect()]
    assert got == [D("33.33"), D("100.00")]
    lines = spark.createDataFrame(
        [("S", "D1", 1, "I", "00", D(5), D(5), D(1)), ("S", "D1", 2, "I", "00", D(5), D(5), D(1))],
        "source_system string, document_no string, line_no int, item_no string, location_code string,"
        " outstanding_quantity decimal(18,4), qty_on_hand decimal(18,4), open_amount decimal(18,2)",
    )
    supply = spark.createDataFrame([], "item_no string, location_code string, on_po boolean, on_assembly boolean, on_production boolean")
    assert {r["status"] for r in backlog.backlog_status(lines, supply).collect()} == {backlog.STATUS_IN_STOCK}


def test_assembly_wins_over_po(spark):
    lines = spark.createDataFrame(
        [("S", "D1", 1, "I", "00", D(5), D(0), D(1))],
        "source_system string, document_no string, line_no int, item_no string, location_code string,"
        " outstanding_quantity decimal(18,4), qty_on_hand decimal(18,4), open_amount decimal(18,2)",
    )
    supply = spark.createDataFrame([("I", "00", True, True, False)], "item_no string, location_code string, on_po boolean, on_assembly boolean, on_production boolean")
    assert backlog.backlog_status(lines, supply).collect()[0]["status"] == backlog.STATUS_ASSEMBLY


def test_lead_time_bounds_and_missing_promise(spark):
    order = dt.date(2026, 1, 1)
    receipts = spark.createDataFrame(
        [("receipt", f"RCT{d}", 10000, "P1" if d != 30 else "P2", "V1", order + dt.timedelta(days=d), 2, f"I{d}", "00", D(1), D(2), None, None)
         for d in (0, 1, 365, 366, 30)],
        "doc_kind string, document_no string, line_no int, order_no string, vendor_no string, posting_date date, type int,"
        " item_no string, location_code string, quantity decimal(18,4), direct_unit_cost decimal(18,4),"
        " return_order_no string, return_reason string",
    )
    archive = spark.createDataFrame(
        [("P1", 1, 1, order, order + dt.timedelta(days=10), None, 10000, "I1", None, dt.datetime(2026, 1, 1)),
         ("P2", 1, 1, order, order - dt.timedelta(days=3), order - dt.timedelta(days=1), 10000, "I30", None, dt.datetime(2026, 1, 1))],
        "po_no string, document_type int, occurrence int, order_date date, expected_date date, requested_date date,"
        " line_no int, item_no string, line_expected_date date, archived_at timestamp",
    )
    got = {r["receipt_no"]: r for r in purchasing.observed_lead_times(receipts, archive, "2027-06-30").collect()}
    assert set(got) == {"RCT1", "RCT365", "RCT30"}
    assert got["RCT1"]["on_time"] is True and got["RCT1"]["days_variance"] == -9
    late = got["RCT30"]
    assert late["promised_receipt_date"] is None and late["on_time"] is None and late["days_variance"] is None
