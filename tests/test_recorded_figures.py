"""Pacing, KPI trend, feeds and stock history on hand-worked rows."""

import datetime as dt
import json
from decimal import Decimal as D

from stockwise.operators import kpi, pacing, stock_history

ENTRY = "invoice_date date, budget_group string, mtd_amount decimal(18,4), monthly_budget decimal(18,4), monthly_forecast decimal(18,4), current_sni decimal(18,4)"


def entries(spark):
    june = lambda day: dt.date(2026, 6, day)
    return spark.createDataFrame(
        [
            (dt.date(2026, 5, 29), "CORE", D(150), D(400), D(300), D(99)), (june(1), "CORE", D(20), D(500), None, D(10)),
            (june(2), "CORE", None, D(500), D(300), D(12)), (june(4), "CORE", D(50), None, None, None), (june(5), "CORE", D(45), D(500), None, None),
            (june(1), "FAB", None, None, None, None),
        ],
        ENTRY,
    )


def test_the_last_entered_total_holds(spark):
    got = {(r.budget_group, r.invoice_date.day): r.daily_amount for r in pacing.daily_from_mtd(entries(spark)).collect()}
    assert got == {("CORE", 29): 150, ("CORE", 1): 20, ("CORE", 2): None, ("CORE", 4): 30, ("CORE", 5): -5, ("FAB", 1): None}


def test_projection_uses_figures_known_on_the_day(spark):
    orders = spark.createDataFrame([("S1", "CORE", D(40)), ("S2", "CORE", D(1000)), ("S3", "EAST", D(7))], "document_no string, budget_group string, total_outstanding decimal(38,2)")
    reviews = spark.createDataFrame([("S1", "Yes"), ("S2", "No"), ("S3", "Yes")], "document_no string, ship_this_month string")
    got = {r.budget_group: r for r in pacing.month_end_projection(entries(spark), orders, reviews, "2026-06-04").collect()}
    core, fab, east = got["CORE"], got["FAB"], got["EAST"]
    assert (core.invoiced_mtd, core.shipped_not_invoiced, core.projection) == (50, 12, 102)
    assert (core.gap_to_forecast, core.gap_to_budget) == (-198, -398)
    assert (fab.projection, fab.gap_to_budget) == (0, None) and east.projection == 7


def test_trend_takes_the_last_recording_and_compares_across_gaps(spark):
    day = lambda n: dt.date(2026, 6, n)
    rows = [
        (1, day(1), None, None, "K", D(5), None, D(4), "lower"), (2, day(1), None, None, "K", D(3), None, D(4), "lower"),
        (3, day(8), None, None, "K", None, None, D(4), "lower"), (4, day(22), None, None, "K", D(9), D(10), D(4), "lower"),
        (5, day(22), "00", "AB", "K", D(9), None, D(9), "higher"), (6, day(22), "00", None, "K", D(9), None, D(9), None),
    ]
    columns = "snapshot_id long, snapshot_date date, location_code string, buyer string, kpi_key string, actual decimal(18,4), target decimal(18,4), goal_value decimal(18,4), direction string"
    table = spark.createDataFrame(rows, columns).selectExpr("*", "'x' as buyer_name")
    got = {(r.location_code, r.buyer, r.snapshot_date.day): (r.actual, r.target, r.status, r.previous_date, r.change) for r in kpi.kpi_trend(table).collect()}
    assert got == {
        (None, None, 1): (3.0, 4.0, "green", None, None), (None, None, 8): (None, 4.0, None, day(1), None),
        (None, None, 22): (9.0, 10.0, "green", day(1), 6.0), ("00", "AB", 22): (9.0, 9.0, "green", None, None), ("00", None, 22): (9.0, 9.0, None, None, None),
    }


def page(number, hour, records, feed="sales_lines"):
    return (number, "ERP", feed, dt.datetime(2026, 6, 1, hour), records)


PAGES = "page_id long, source_system string, feed string, received_at timestamp_ntz, records array<string>"


def test_months_without_postings_have_rows(spark):
    rows = [
        ("00", "A", dt.date(2025, 5, 3), "Purchase", D(10)), ("00", "A", dt.date(2025, 7, 9), "Sale", D(-4)), ("00", "B", dt.date(2025, 7, 9), "5", D(-1)),
        (None, "A", dt.date(2026, 6, 1), "Sale", D(-2)), ("00", "A", dt.date(2026, 7, 1), "Sale", D(-2)), ("00", "A", None, "Sale", D(-2)),
    ]
    ledger = spark.createDataFrame(rows, "location_code string, item_no string, posting_date date, entry_type string, quantity decimal(18,4)")
    items = spark.createDataFrame([("A", D(3))], "item_no string, unit_cost decimal(18,4)")
    got = {(r.location_code, str(r.month)[:7]): r for r in stock_history.month_end_stock(ledger, items, "2026-06-30").collect()}
    assert len(got) == 15 and got[None, "2026-06"].closing_value == -6 and got[None, "2026-06"].usage_value == 6
    assert (got["00", "2025-06"].closing_qty, got["00", "2025-06"].usage_value, got["00", "2025-07"].closing_qty) == (10, 0, 5)
    assert got["00", "2026-03"].turns is None and got["00", "2026-04"].turns == 12 / ((2 * 30 + 10 * 18) / 12)
    assert got["00", "2026-06"].turns == 12 / 18 * 12 / 12
