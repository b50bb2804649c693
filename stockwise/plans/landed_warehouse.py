"""The live company's warehouse from landed extract files alone.

Each entity has one load specification: its file, the headers that stand for its
columns, the columns a row can't do without, and the types of those that aren't
text.  A load reads the entity's latest complete file, sets refused rows aside
with the reason, and writes the others with every landed column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise import DEFAULT_AS_OF
from stockwise.functions import decode_entry_type, decode_entry_type_sql, is_blank
from stockwise.operators import masters, purchasing
from stockwise.operators.extracts import LEDGER_WINDOW_EXTRACT_SQL, SALES_LINE_AMOUNTS_SQL, live_window, sales_line_amounts
from stockwise.operators.inventory import quantity_on_hand
from stockwise.operators.quality import DEFAULT_COMPANY
from stockwise.plans.warehouse import publish_tables
from stockwise.session import run_dir
from stockwise.sources import read_table
from stockwise.sources.extract_files import ITEM_ALIASES, LEDGER_ALIASES, NO_NULL_TEXT, choose_extract_file, conform_columns
from stockwise.sources.landing import export_dated

YEARS = 4


@dataclass(frozen=True)
class LandedEntity:
    file: str
    required: tuple[str, ...]
    types: Mapping[str, str] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)


def _typed(**columns: str) -> dict[str, str]:
    """Column types from space-separated column names by type."""
    names = {"quantity": "decimal(18,4)", "value": "decimal(38,8)", "balance": "decimal(38,4)", "amount": "decimal(38,2)"}
    return {c: names.get(kind, kind) for kind, listed in columns.items() for c in listed.split()}


ENTITIES = {
    "ledger": LandedEntity(
        "ItemLedgerEntries", ("item_no", "posting_date"),
        _typed(bigint="entry_no", date="posting_date", boolean="drop_shipment", timestamp_ntz="extracted_at", quantity="quantity invoiced_quantity remaining_quantity"),
        LEDGER_ALIASES,
    ),
    "purchase_values": LandedEntity(
        "ValueEntries", ("item_no", "posting_date"),
        _typed(bigint="entry_no ile_entry_no", date="posting_date", quantity="invoiced_quantity valued_quantity cost_amount_actual sales_amount_actual"),
    ),
    "po_lines": LandedEntity(
        "PurchaseLines", ("po_no",),
        _typed(int="line_no days_late", date="order_date promised_date", boolean="is_late unconfirmed", quantity="outstanding_qty unit_cost qty_rni", value="rni_value"),
    ),
    "returns": LandedEntity("ReturnShipments", ("return_no",), _typed(date="posting_date", quantity="quantity", value="amount")),
    "lead_times": LandedEntity(
        "ObservedLeadTimes", ("item_no", "vendor_no"),
        _typed(
            date="order_date promised_receipt_date line_promised_date actual_receipt_date", int="actual_lt_days promised_lt_days days_variance",
            boolean="on_time", quantity="qty_received unit_cost",
        ),
    ),
    "sales_lines": LandedEntity("SalesLines", ("item_no", "shipment_no"), _typed(int="line_no", amount="amount")),
    "items": LandedEntity(
        "Items", ("item_no",),
        _typed(
            int="row_no bad_fields", boolean="blocked", date="last_date_modified",
            quantity="unit_cost standard_cost unit_price qty_on_hand reorder_point safety_stock_qty order_multiple",
        ),
        ITEM_ALIASES,
    ),
    "vendors": LandedEntity("Vendors", ("vendor_no",), _typed(boolean="blocked")),
    "locations": LandedEntity("Locations", ("location_code",), _typed(boolean="is_active")),
    "item_vendor": LandedEntity("ItemVendors", ("item_no", "vendor_no")),
    "on_hand": LandedEntity("QuantityOnHand", ("item_no",), _typed(balance="qty_on_hand")),
}


def live_extracts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, company: str = DEFAULT_COMPANY) -> dict[str, DataFrame]:
    """The live company's extract of each entity, with all source columns."""
    table = lambda name: read_table(spark, root, name)
    ledger, values = (table(t).filter(F.col("company") == company) for t in ("item_ledger", "value_entry"))
    items = masters.active_items(table("item_master"))
    return {
        "ledger": ledger.filter(live_window(as_of, YEARS)),
        "purchase_values": values.filter(live_window(as_of, YEARS)),
        "po_lines": purchasing.po_line_status(table("purchase_header"), table("purchase_line"), as_of),
        "returns": purchasing.vendor_returns(table("receipt_line"), as_of),
        "lead_times": purchasing.observed_lead_times(table("receipt_line"), table("po_archive"), as_of),
        "sales_lines": sales_line_amounts(table("sales_line"), as_of),
        "items": items,
        "vendors": masters.active_vendors(table("vendor_master")),
        "locations": table("location_master"),
        "item_vendor": masters.item_vendor_catalog(items, masters.upsert_vendors(table("vendor_master"))),
        "on_hand": quantity_on_hand(ledger),
    }


def land_extracts(extracts: Mapping[str, DataFrame], folder: str, as_of: str = DEFAULT_AS_OF) -> dict[str, int]:
    """Write one dated text file per entity; rows by entity, 0 for an empty extract."""
    landed = {}
    for entity, rows in extracts.items():
        # Times are written as text, since their text format in files drops microseconds.
        times = {c: F.col(c).cast("string") for c, kind in rows.dtypes if kind.startswith("timestamp")}
        files = export_dated(rows.withColumns(times), ENTITIES[entity].file, folder, as_of, company_col=None)
        landed[entity] = sum(r["rows"] for r in files.collect())
    return landed


def read_latest(spark: SparkSession, folder: str, entity: str, company: str = DEFAULT_COMPANY) -> DataFrame:
    """The latest complete file of an entity, typed.  A value that doesn't fit its type is null."""
    spec = ENTITIES[entity]
    path = choose_extract_file(spark, [folder], spec.file, company)
    if path is None:
        raise FileNotFoundError(f"no complete {spec.file} file of {company} under {folder}")
    # An empty field is null and a quoted one blank, as they were written.
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("lineSep", "\n").option("nullValue", NO_NULL_TEXT)
    rows = conform_columns(reader.csv(path), spec.aliases, spec.required)
    return rows.withColumns({c: F.col(c).try_cast(kind) for c, kind in spec.types.items() if c in rows.columns})


def judged(rows: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Rows with the ``reason`` why one is refused: the first required column that is null or blank."""
    missing = [F.when(is_blank(F.col(c).cast("string")), F.lit(f"missing {c}")) for c in required]
    return rows.withColumn("reason", F.coalesce(*missing))


def last_row_of_each_item(items: DataFrame) -> DataFrame:
    rest = [c for c in items.columns if c not in ("item_no", "row_no")]
    last = items.groupBy("item_no").agg(F.max(F.struct("row_no", *rest)).alias("last"))
    return last.select("item_no", "last.*").select(*items.columns)


def build_from_landed(spark: SparkSession, folder: str, target: str, as_of: str = DEFAULT_AS_OF, company: str = DEFAULT_COMPANY) -> dict[str, int]:
    """Publish a table per entity from the files in ``folder``, and the refused
    rows of each as ``<entity>_rejected``.  Returns the rows of each table."""
    tables = {}
    for entity, spec in ENTITIES.items():
        rows = read_latest(spark, folder, entity, company)
        if entity == "purchase_values":
            rows = rows.filter(decode_entry_type("ile_entry_type") == "Purchase")
        rows = judged(rows, spec.required)
        tables[entity] = rows.filter(F.col("reason").isNull()).drop("reason")
        tables[f"{entity}_rejected"] = rows.filter(F.col("reason").isNotNull())
    tables["items"] = last_row_of_each_item(tables["items"])
    tables["lead_times"] = purchasing.backfill_location(tables["lead_times"], tables["ledger"], "receipt_no")
    manifest = publish_tables(spark, tables, target, as_of, extra={"kind": "landed"})
    return {r["table_name"]: r["rows"] for r in manifest.collect()}


def landed_warehouse_build_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Land the live company's extracts, build its warehouse from the files, and count both."""
    base = run_dir(spark, "landed_warehouse")
    landed = land_extracts(live_extracts(spark, root, as_of), f"{base}/landing", as_of)
    rows = build_from_landed(spark, f"{base}/landing", f"{base}/warehouse", as_of)
    counts = [(entity, landed[entity], rows[entity], rows[f"{entity}_rejected"]) for entity in ENTITIES]
    return spark.createDataFrame(counts, "entity string, rows_landed bigint, rows_loaded bigint, rows_rejected bigint")


def _counts_sql() -> str:
    blank = "coalesce(trim(CAST({} AS VARCHAR)), '') = ''".format
    purchase = f"{decode_entry_type_sql('ile_entry_type')} = 'Purchase'"
    extracts = {
        "ledger": f"SELECT * FROM ({LEDGER_WINDOW_EXTRACT_SQL}) WHERE company = 'C1'",
        "purchase_values": f"SELECT * FROM value_entry WHERE company = 'C1' AND posting_date > DATE '{DEFAULT_AS_OF}' - INTERVAL {YEARS} YEAR",
        "po_lines": purchasing.PO_LINE_STATUS_SQL,
        "returns": purchasing.VENDOR_RETURNS_SQL,
        "lead_times": purchasing.OBSERVED_LEAD_TIMES_SQL,
        "sales_lines": SALES_LINE_AMOUNTS_SQL,
        "items": masters.ACTIVE_ITEM_EXTRACT_SQL,
        "vendors": masters.ACTIVE_VENDOR_EXTRACT_SQL,
        "locations": "SELECT * FROM location_master",
        "item_vendor": masters.ITEM_VENDOR_CATALOG_SQL,
        "on_hand": "SELECT item_no, location_code FROM item_ledger WHERE company = 'C1' GROUP BY 1, 2 HAVING sum(quantity) <> 0",
    }
    parts = []
    for entity, sql in extracts.items():
        refused = " OR ".join(blank(c) for c in ENTITIES[entity].required)
        counted = f"FILTER (WHERE {purchase if entity == 'purchase_values' else 'true'} AND {{}})".format
        loaded = "count(DISTINCT item_no)" if entity == "items" else "count(*)"
        parts.append(
            f"SELECT '{entity}' AS entity, count(*) AS rows_landed, {loaded} {counted(f'NOT ({refused})')} AS rows_loaded,"
            f" count(*) {counted(f'({refused})')} AS rows_rejected FROM ({sql})"
        )
    return "\nUNION ALL\n".join(parts)


LANDED_WAREHOUSE_BUILD_SQL = _counts_sql()
