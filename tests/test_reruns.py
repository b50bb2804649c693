"""Second runs: older changes, shipped sources, empty entities and a stop between landing and checkpoint."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stockwise.operators.backlog import open_supply_keys
from stockwise.operators.quality import load_document_lines
from stockwise.operators.state import merge_state
from stockwise.sources import read_table
from stockwise.sources.extract_files import feed_scan, read_extract_csv
from stockwise.sources.incremental import KeyCheckpoint, extract_increment
from stockwise.sources.landing import export_dated, read_landed
from stockwise.sources.storage import VersionedTable


def test_an_older_change_does_not_replace_a_newer_state(spark):
    schema = "k string, answer string, updated_at timestamp"
    state = spark.createDataFrame([("a", "new", datetime(2026, 5, 2)), ("b", "old", datetime(2026, 5, 1))], schema)
    changes = spark.createDataFrame([("a", "late", datetime(2026, 5, 1)), ("b", "newer", datetime(2026, 5, 3))], "k string, answer string, changed_at timestamp")
    merged = merge_state(state, changes, ["k"], ["changed_at"])
    assert {r.k: r.answer for r in merged.collect()} == {"a": "new", "b": "newer"}


def test_an_entity_without_rows_is_counted(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("purchase_line", "sales_line", "receipt_line")]
    counts = {r.entity: (r.loaded, r.rejected) for r in load_document_lines(tables[0], tables[1].limit(0), tables[2]).collect()}
    assert counts["sales_lines"] == (0, 0) and len(counts) == 3


def test_open_purchase_lines_without_an_item_are_supply(spark, sf001):
    po = read_table(spark, sf001, "purchase_line").withColumn("item_no", F.lit(None).cast("string"))
    keys = open_supply_keys(po, read_table(spark, sf001, "supply_order")).filter("on_po").collect()
    assert keys and all(r.item_no is None for r in keys)


def test_a_batch_landed_before_a_stop_is_not_landed_again(spark, sf001, tmp_path):
    ledger = read_table(spark, sf001, "item_ledger").filter("company = 'C1'")
    middle = ledger.approxQuantile("entry_no", [0.5], 0.01)[0]
    out = str(tmp_path / "out")
    extract_increment(spark, ledger.filter(F.col("entry_no") <= middle), out, KeyCheckpoint(spark, str(tmp_path / "lost")))
    extract_increment(spark, ledger, out, KeyCheckpoint(spark, str(tmp_path / "kept")))
    landed = spark.read.parquet(*(str(p) for p in (tmp_path / "out").glob("company=C1/batch=*")))
    assert landed.count() == ledger.count() and set(landed.columns) == set(ledger.columns)


def test_a_version_derived_from_an_older_one_is_refused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit({"n": 1})
    seen = table.latest()
    table.commit({"n": 2}, after=seen)
    with pytest.raises(FileExistsError):
        table.commit({"n": 3}, after=seen)
    assert table.current() == {"n": 2}


def test_a_rerun_publishes_the_new_rows(spark, tmp_path):
    out = str(tmp_path / "landing")
    rows = spark.createDataFrame([("C1", "a"), ("C1", "b"), (None, "c"), ("D/2", "two\nlines")], "company string, v string")
    export_dated(rows.where("v != 'b'"), "Items", out, "2026-06-30")
    files = {r.company: (r.file_name, r.rows) for r in export_dated(rows, "Items", out, "2026-06-30").collect()}
    assert files["C1"] == ("Items_C1_20260630.csv", 2) and files[None] == ("Items_none_20260630.csv", 1) and files["D/2"][1] == 1
    assert sorted(r.v for r in read_landed(spark, out, "Items").collect()) == ["a", "b", "c", "two\nlines"]


def test_rows_are_numbered_across_the_parts_of_a_file(spark, tmp_path):
    out = str(tmp_path / "landing")
    export_dated(spark.range(100).selectExpr("'C1' AS company", "id").repartitionByRange(4, "id"), "Items", out, "2026-06-30")
    back = read_extract_csv(spark, out, "Items", {"id": "id"}).orderBy("row_no").collect()
    assert [(r.row_no, r.id) for r in back] == [(i + 1, str(i)) for i in range(100)]


def test_a_bad_record_costs_only_itself(spark, tmp_path):
    # Made-up feed page with records that are no objects.
    (tmp_path / "page.json").write_text(json.dumps({"value": [{"No": " 1 "}, "broken", 7, None, {"No": "2"}]}))
    rows, bad = feed_scan(spark, str(tmp_path), {"no": "No"})
    assert sorted(r.no for r in rows.collect()) == ["1", "2"]
    assert sorted(r.raw for r in bad.collect()) == ["7", "broken"]
