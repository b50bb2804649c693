"""Write pipelines: resumable extraction, atomic source replacement,
dated landing files and versioned publishing."""

import pytest
from pyspark.sql import functions as F
from stockwise.plans.warehouse import current_tables, publish_tables
from stockwise.sources import read_table
from stockwise.sources.incremental import KeyCheckpoint, extract_increment, read_batches
from stockwise.sources.landing import export_dated, read_landed
from stockwise.sources.storage import list_names


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_incremental_extract_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    ledger = read_table(spark, sf001, "item_ledger").filter(F.col("company").isin("C1", "C2"))

    class Interrupted(KeyCheckpoint):
        """Fails on its third record, when that batch has landed already."""

        left = 2

        def advance(self, *args):
            if not self.left:
                raise RuntimeError("interrupted")
            self.left -= 1
            super().advance(*args)

    out, folder = str(tmp_path / "out"), str(tmp_path / "ckpt")
    with pytest.raises(RuntimeError):
        extract_increment(spark, ledger, out, Interrupted(spark, folder), batch_size=4000)
    ckpt = KeyCheckpoint(spark, folder)
    assert len(extract_increment(spark, ledger, out, ckpt, batch_size=4000)) >= 1
    landed = [f"{out}/{company}/{batch}" for company in list_names(spark, out) if company.startswith("company=") for batch in list_names(spark, f"{out}/{company}")]
    cols = ["company", "entry_no", "item_no", "quantity"]
    assert _multiset(read_batches(spark, landed), cols) == _multiset(ledger, cols)
    assert extract_increment(spark, ledger, out, ckpt, batch_size=4000) == []
    top = ledger.filter("company = 'C1'").agg(F.max("entry_no")).first()[0]
    assert ckpt.get("C1") == top


def test_gaps_between_ledger_keys_cost_no_batches(spark, sf001, tmp_path):
    ledger = read_table(spark, sf001, "item_ledger").filter("company = 'C1'").withColumn("entry_no", F.col("entry_no") + F.when(F.col("entry_no") % 2 == 0, 10**15).otherwise(0))
    checkpoint = KeyCheckpoint(spark, str(tmp_path / "ckpt"))
    paths = extract_increment(spark, ledger, str(tmp_path / "out"), checkpoint, batch_size=4000)
    cols = ["company", "entry_no", "item_no", "quantity"]
    assert _multiset(read_batches(spark, paths), cols) == _multiset(ledger, cols)
    assert len(list_names(spark, str(tmp_path / "ckpt" / "C1"))) == len(paths) <= 3
    assert checkpoint.get("C1") == ledger.agg(F.max("entry_no")).first()[0]


def test_dated_export_publishes_complete_files_only(spark, sf001, tmp_path):
    ledger = read_table(spark, sf001, "item_ledger").select("company", "entry_no", "document_no", "location_code")
    out = str(tmp_path / "landing")
    files = {r["company"]: (r["file_name"], r["rows"]) for r in export_dated(ledger, "ItemLedgerEntries", out, "2026-06-30").collect()}
    assert files["C1"][0] == "ItemLedgerEntries_C1_20260630.csv"
    names = list_names(spark, out)
    visible = [n for n in names if n.endswith(".csv")]
    assert sorted(visible) == sorted(f for f, _ in files.values())
    back = read_landed(spark, out, "ItemLedgerEntries")
    assert back.count() == ledger.count()
    per_file = {r["file_name"]: r["n"] for r in back.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert per_file == {f: n for f, n in files.values()}


def test_publish_switches_versions_atomically(spark, tmp_path):
    target = str(tmp_path / "wh")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    publish_tables(spark, {"items": a}, target, "2026-06-30", legacy_copies=["items"])
    assert current_tables(spark, target)["legacy_items"].count() == 2
    publish_tables(spark, {"items": a.limit(1)}, target, "2026-06-30")
    cur = current_tables(spark, target)
    assert cur["items"].count() == 1 and "legacy_items" not in cur


def test_a_mode_rebuilds_only_the_sides_it_names(spark, sf001, tmp_path):
    from stockwise.plans.warehouse import build_warehouse
    from stockwise.sources.storage import VersionedTable

    target = str(tmp_path / "wh")
    summary = lambda mode: {r.table_name: r.asDict() for r in build_warehouse(spark, sf001, target, mode).collect()}
    builds = lambda: [VersionedTable(spark, f"{target}/{side}").latest() for side in ("live", "history", "combined")]
    live = summary("live")
    assert builds() == [1, 0, 1] and all(r["history_rows"] == 0 for r in live.values())
    both = summary("historical")
    assert builds() == [1, 1, 2] and both["ledger"]["live_rows"] == live["ledger"]["live_rows"] and both["ledger"]["history_rows"] > 0
    assert both["items"] == live["items"] and both["items"]["control_total"] is None
    assert summary("merge") == both and builds() == [1, 1, 3]
    assert summary("full") == both and builds() == [2, 2, 4]
    assert not list_names(spark, f"{target}/combined/data")  # nothing is copied
    assert VersionedTable(spark, f"{target}/combined").current()["mode"] == "full"
    with pytest.raises(ValueError):
        build_warehouse(spark, sf001, target, "nightly")


def test_reports_run_on_the_stored_ledger(spark, sf001, tmp_path):
    from stockwise.operators.planning import demand_spikes
    from stockwise.plans.warehouse import build_warehouse

    build_warehouse(spark, sf001, str(tmp_path), "full")
    stored = current_tables(spark, f"{tmp_path}/combined")
    raw, sales = read_table(spark, sf001, "item_ledger"), read_table(spark, sf001, "sales_line")
    assert set(raw.columns) <= set(stored["ledger"].columns)
    assert set(read_table(spark, sf001, "value_entry").columns) <= set(stored["purchase_values"].columns)
    loadable = raw.filter("coalesce(trim(item_no), '') <> ''")
    spikes = _multiset(demand_spikes(stored["ledger"], sales), ["entry_no", "company", "z_score", "quantity"])
    assert spikes and spikes == _multiset(demand_spikes(loadable, sales), ["entry_no", "company", "z_score", "quantity"])


def test_landed_text_survives(spark, sf001, tmp_path):
    from stockwise.plans.landed_warehouse import build_from_landed, land_extracts, live_extracts, read_latest

    extracts = live_extracts(spark, sf001)
    # Made-up descriptions with everything that could break a text file.
    odd = ["007", ' "quoted", twice "" ', "line\nbreak", "win\r\ndows", "back\\slash\\", "¾ Größe Ø 日本", "#1", "'", "", None, "a,b;c\t"]
    items = extracts["items"].withColumn("k", F.monotonically_increasing_id() % len(odd)).drop("description")
    rows = spark.createDataFrame(list(enumerate(odd)), "k long, description string")
    items = items.join(rows, "k").drop("k")
    items.write.parquet(f"{tmp_path}/items")
    extracts["items"] = spark.read.parquet(f"{tmp_path}/items")
    landed = land_extracts(extracts, f"{tmp_path}/landing")
    columns = ["item_no", "row_no", "description", "unit_cost", "blocked", "last_date_modified", "lead_time_calc"]
    assert landed["items"] == extracts["items"].count()
    as_text = lambda df: sorted(map(repr, df.select(*columns).collect()))
    assert as_text(read_latest(spark, f"{tmp_path}/landing", "items")) == as_text(extracts["items"])
    assert as_text(read_latest(spark, f"{tmp_path}/landing", "ledger").selectExpr(*(f"{c} as {d}" for c, d in zip(["item_no", "entry_no", "location_code", "quantity", "drop_shipment", "posting_date", "extracted_at"], columns)))) == as_text(
        extracts["ledger"].selectExpr(*(f"{c} as {d}" for c, d in zip(["item_no", "entry_no", "location_code", "quantity", "drop_shipment", "posting_date", "extracted_at"], columns)))
    )
    build_from_landed(spark, f"{tmp_path}/landing", f"{tmp_path}/warehouse")
    tables = current_tables(spark, f"{tmp_path}/warehouse")
    assert tables["items"].groupBy("item_no").count().filter("count > 1").isEmpty()
    blank = "coalesce(trim(location_code), '') = ''"
    assert tables["lead_times"].filter(blank).count() < extracts["lead_times"].filter(blank).count()


def test_company_union_tags_and_windows_live_rows(spark):
    import datetime as dt

    from stockwise.operators.extracts import company_union

    rows = [(1, dt.date(2020, 1, 1)), (2, dt.date(2025, 1, 1)), (3, None)]
    frame = spark.createDataFrame(rows, "entry_no long, posting_date date")
    out = company_union([("C1", frame), ("C2", frame)], as_of="2026-06-30", years=4)
    got = sorted((r["company"], r["entry_no"]) for r in out.collect())
    assert got == [("C1", 2), ("C2", 1), ("C2", 2), ("C2", 3)]
