"""Seed defaults, keyed upserts, parity modes and the smaller helpers."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockwise.operators import masters, planning
from stockwise.operators.state import (
    DEFAULT_PARAMETERS,
    PlanningParameters,
    default_parameters,
    last_row_wins,
    merge_state,
    seed_defaults,
)
from stockwise.sources import read_table
from stockwise.sources.extract_files import MissingColumnError, choose_extract_file, resolve_headers


def test_seed_inserts_absent_or_overwrites(spark):
    table = spark.createDataFrame([("ss_days_a", "12", "Days", "kept")], "name string, value string, unit string, note string")
    seeded = {r["name"]: r["value"] for r in seed_defaults(table, default_parameters(spark), ["name"]).collect()}
    assert len(seeded) == len(DEFAULT_PARAMETERS) and seeded["ss_days_a"] == "12"
    over = {r["name"]: r["value"] for r in seed_defaults(table, default_parameters(spark), ["name"], overwrite=True).collect()}
    assert over["ss_days_a"] == "10"
    params = PlanningParameters.from_table(default_parameters(spark))
    assert params.working_days_year == 252 and params.abc_b_threshold == 0.95


def test_merge_state_is_idempotent_and_keeps_untouched_keys(spark):
    t = dt.datetime
    state = spark.createDataFrame([("D1", "old", t(2026, 1, 1)), ("D2", "keep", t(2026, 1, 1))],
                                  "document_no string, answer string, updated_at timestamp")
    changes = spark.createDataFrame([("D1", "mid", t(2026, 2, 1)), ("D1", "new", t(2026, 3, 1)), (" ", "x", t(2026, 3, 1))],
                                    "document_no string, answer string, changed_at timestamp")
    once = merge_state(state, changes, ["document_no"], ["changed_at"])
    twice = merge_state(once.select("document_no", "answer", "updated_at"), changes, ["document_no"], ["changed_at"])
    got = {r["document_no"]: (r["answer"], r["updated_at"]) for r in twice.collect()}
    assert got == {"D1": ("new", t(2026, 3, 1)), "D2": ("keep", t(2026, 1, 1))}
    assert last_row_wins(changes, ["document_no"], ["changed_at"]).count() == 1


def test_an_older_change_never_wins(spark):
    t = dt.datetime
    state = spark.createDataFrame([("D1", "newest", t(2026, 3, 1))], "document_no string, answer string, updated_at timestamp")
    change = lambda answer, day: spark.createDataFrame([("D1", answer, day)], "document_no string, answer string, changed_at timestamp")
    now = F.lit(t(2026, 6, 1))
    old = merge_state(state, change("old", t(2026, 2, 1)), ["document_no"], ["changed_at"], at=now)
    assert [r.answer for r in old.collect()] == ["newest"]
    # What was stamped in June was changed in April, so a change of May is newer.
    april = merge_state(state, change("april", t(2026, 4, 1)), ["document_no"], ["changed_at"], at=now)
    may = merge_state(april, change("may", t(2026, 5, 1)), ["document_no"], ["changed_at"], at=now)
    assert [(r.answer, r.updated_at) for r in may.collect()] == [("may", t(2026, 6, 1))]
    assert [r.answer for r in merge_state(may, change("april", t(2026, 4, 1)), ["document_no"], ["changed_at"], at=now).collect()] == ["may"]


def test_on_hand_last_mode_takes_last_location(spark):
    items = spark.createDataFrame([("A", D(0))], "item_no string, qty_on_hand decimal(18,4)")
    qoh = spark.createDataFrame([("A", "00", D(5), 1), ("A", "01", D(7), 2)], "item_no string, location_code string, qty_on_hand decimal(18,4), seq int")
    assert masters.apply_on_hand(items, qoh).first()["qty_on_hand"] == 12
    assert masters.apply_on_hand(items, qoh, mode="last", order=["seq"]).first()["qty_on_hand"] == 7


def test_manual_exclusions_win_per_location(spark):
    rules = spark.createDataFrame([("A", "rule"), ("B", "rule")], "item_no string, reason string")
    ledger = spark.createDataFrame([("A", "L1"), ("A", "L1"), ("A", None), ("B", "L1"), ("C", "L1")], "item_no string, location_code string")
    decisions = "item_no string, decisions array<struct<location_code string, excluded boolean, reason string>>"
    supplement = spark.createDataFrame(
        [("A", [(None, False, "keep")]), ("B", [("L1", False, "x"), ("L1", None, "by hand")]), ("C", []), ("D", [("L9", True, None)]), ("E", None)], decisions
    )
    got = {tuple(r) for r in masters.apply_manual_exclusions(rules, ledger, supplement).collect()}
    assert got == {("A", "L1", "rule", "rule"), ("B", "L1", "manual", "by hand"), ("D", "L9", "manual", None)}


def test_header_resolution_and_missing_column():
    pos = resolve_headers(["No.", "Description", "Item No.", "Qty. on Hand"], {"no.": "item_no", "item no.": "item_no", "qty. on hand": "qty_on_hand"}, ["item_no"])
    assert pos["item_no"] == 2 and pos["qty_on_hand"] == 3
    assert resolve_headers(["Entry No.", "Posting Date Text"], {}, ["posting date"])["posting date"] == 1
    try:
        resolve_headers(["a"], {}, ["item_no"])
        raise AssertionError("expected a missing column")
    except MissingColumnError:
        pass


def test_choose_extract_prefers_first_folder_then_latest(spark, tmp_path):
    a, b = tmp_path / "a", tmp_path / "b"
    for folder, names in ((a, ["Items_C1_20260101.csv"]), (b, ["Items_C1_20260301.csv", "Items_C1_2026_03_05.csv", "Items_C1_20260309.csv.partial"])):
        folder.mkdir()
        for n in names:
            (folder / n).write_text("No.\nX\n")
    assert choose_extract_file(spark, [str(b), str(a)], "Items", "C1").endswith("Items_C1_2026_03_05.csv")
    assert choose_extract_file(spark, [str(a), str(b)], "Items", "C1").endswith("Items_C1_20260101.csv")
    assert choose_extract_file(spark, [str(a)], "Items", "C9") is None


def test_service_level_safety_stock(spark, sf001):
    ledger = read_table(spark, sf001, "item_ledger")
    items = masters.upsert_items(read_table(spark, sf001, "item_master"))
    abc = planning.abc_classes(planning.daily_usage(ledger), items)
    xyz = planning.xyz_classes(ledger)
    out = planning.service_level_safety_stock(abc, xyz, ledger, items)
    assert out.count() == abc.count()
    assert out.filter(F.col("safety_stock") < 0).count() == 0
    assert abs(out.first()["z"] - 1.6448536) < 1e-6


def test_service_level_job_has_a_row_for_each_usage_row(spark, sf001):
    """Deviation and stock against days listed one by one."""
    from datetime import date, timedelta
    from statistics import NormalDist, stdev

    out = {(r.item_no, r.location_code): r for r in planning.service_level_safety_stock_job(spark, sf001).collect()}
    assert len(out) == planning.daily_usage_job(spark, sf001).count()
    totals = {}
    for r in planning.lookback_usage(spark.read.parquet(f"{sf001}/item_ledger.parquet")).collect():
        days = totals.setdefault((r.item_no, r.location_code), {})
        days[r.posting_date] = days.get(r.posting_date, 0) + float(r.usage_qty)
    first = date(2026, 6, 30) - timedelta(days=181)
    for pair, days in list(totals.items())[:200]:
        r, daily = out[pair], [days.get(first + timedelta(days=i), 0.0) for i in range(182)]
        level = planning.SERVICE_LEVELS.get((r.abc_class, r.xyz_class), 0.95)
        assert r.service_level == level and abs(r.daily_std - stdev(daily)) < 1e-6 * max(1, r.daily_std)
        assert abs(r.safety_stock - NormalDist().inv_cdf(level) * r.daily_std * r.lead_days**0.5) < 1e-6 * max(1, r.safety_stock)
