"""Every query with reference SQL must equal DuckDB's answer over the same
tables, on the sf0.01 tables and on the small tables full of odd rows
(nulls, repeats, padded keys)."""

import importlib

import pytest

from oracle import assert_matches

QUERIES = {
    "inventory": ["quantity_on_hand", "monthly_demand", "monthly_value", "rollup_on_hand_check", "decode_entry_types"],
    "extracts": ["ledger_window_extract", "value_window_extract", "company_tagged_union", "sales_line_amounts"],
    "purchasing": [
        "po_line_status", "purchase_exceptions_by_vendor", "vendor_returns", "latest_po_archive",
        "observed_lead_times", "backfill_receipt_location", "load_lead_times",
        "supplier_scorecard", "vendor_location_scorecard",
    ],
    "spend": [
        "receipt_duplication_factor", "receipt_spend", "dedup_receipt_spend", "ledger_purchase_spend",
        "vendor_monthly_spend", "entry_type_profile", "spend_reconciliation",
    ],
    "masters": [
        "cleanse_item_extract", "cleanse_vendor_extract", "latest_snapshot_rows", "active_item_extract",
        "active_vendor_extract", "item_vendor_catalog", "pack_sizes",
        "apply_exclusions", "apply_manual_exclusions", "apply_on_hand", "discover_locations",
    ],
    "backlog": [
        "open_order_lines", "open_supply_keys", "backlog_status", "order_summary", "supply_shortage",
        "carry_reviews", "review_change_audit",
    ],
    "planning": [
        "daily_usage", "demand_spikes", "spike_drilldown", "abc_classes", "xyz_classes", "safety_stock",
        "replenishment_plan", "aging_overstock", "dead_stock_value", "stocking_advice",
    ],
    "ordering": ["purchase_proposal"],
    "promising": ["order_promising"],
    "stock_history": ["inventory_turns"],
    "valuation": ["fifo_stock_valuation"],
    "pacing": ["daily_from_mtd", "month_end_projection"],
    "kpi": ["kpi_trend"],
    "quality": [
        "reject_audit",
        "load_document_lines", "table_profile", "ledger_value_link_check",
    ],
}

# Jobs that write tables or files; their returned summaries have SQL too.
WRITE_QUERIES = {
    "plans.warehouse": [
        "warehouse_live_build", "warehouse_history_build", "live_history_merge", "monthly_history_rollup",
        "publish_warehouse", "build_warehouse",
    ],
    "plans.landed_warehouse": ["landed_warehouse_build"],
    "plans.planning_table": ["item_calculator"],
    "plans.kpi_recording": ["kpi_recording"],
    "sources.landing": ["dated_extract_export", "erp_extract_landing"],
    "sources.incremental": ["incremental_ledger_extract"],
    "streaming.streams": [
        "ledger_stream_on_hand", "ledger_stream_monthly_demand", "review_stream_state", "sales_feed_stream_backlog",
    ],
}

CASES = [(f"operators.{m}", n) for m, names in QUERIES.items() for n in names]
CASES += [(m, n) for m, names in WRITE_QUERIES.items() for n in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_dir, folder, module, name):
    mod = importlib.import_module(f"stockwise.{module}")
    root = f"{data_dir}/{folder}"
    job = getattr(mod, f"{name}_job")
    sql = getattr(mod, f"{name.upper()}_SQL")
    assert_matches(job(spark, root), root, sql, rel=1e-7)
