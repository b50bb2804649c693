"""Loading checks: required fields, reject audits, quarantine, table
profiles, ledger-to-value links and approximate reach.

Every split of rows into accepted and rejected is one column
expression, so the counts of both sides always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions import ENTRY_TYPE_LABELS, decode_entry_type, decode_entry_type_sql, is_blank
from stockwise.functions.files import file_stamp
from stockwise.sources import read_table

DEFAULT_COMPANY = "C1"

# Quarantine reasons, in the order they are tested.
REASON_ITEM = "missing item"
REASON_DATE = "missing date"
REASON_QUANTITY = "missing quantity"
REASON_TYPE = "unknown entry type"


def ledger_rejected(ledger: DataFrame) -> Column:
    """A ledger row is refused without an item or a posting date."""
    return is_blank("item_no") | F.col("posting_date").isNull()


def reject_audit(ledger: DataFrame) -> DataFrame:
    """Input, accepted and rejected row counts per load batch (file)."""
    rejected = ledger_rejected(ledger)
    return ledger.groupBy(F.col("extract_file").alias("batch")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~rejected).alias("rows_inserted"),
        F.count_if(rejected).alias("rows_rejected"),
    )


def quarantine_reason(ledger: DataFrame) -> Column:
    decoded = decode_entry_type("entry_type")
    return (
        F.when(is_blank("item_no"), F.lit(REASON_ITEM))
        .when(F.col("posting_date").isNull(), F.lit(REASON_DATE))
        .when(F.col("quantity").isNull(), F.lit(REASON_QUANTITY))
        .when(~F.coalesce(decoded.isin(ENTRY_TYPE_LABELS), F.lit(False)), F.lit(REASON_TYPE))
    )


def quarantine_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Every ledger row, whole, with a null reason when accepted, else the
    first failed check."""
    return ledger.withColumns({"entry_type": decode_entry_type("entry_type"), "reason": quarantine_reason(ledger)})


#: What a reader of loaded ledger rows or purchase values usually wants.
LEDGER_COLUMNS = ["entry_no", "company", "posting_date", "entry_type", "item_no", "location_code", "quantity", "batch_id"]
PURCHASE_VALUE_COLUMNS = ["entry_no", "company", "posting_date", "item_no", "source_no", "cost_amount_actual"]


def load_ledger_batches(ledger: DataFrame) -> DataFrame:
    """Accepted ledger rows with all their columns, the entry type decoded,
    the default company filled in, and the batch id (the extract file's date
    stamp as yyyyMMdd)."""
    return ledger.filter(~ledger_rejected(ledger)).withColumns({
        "company": F.when(is_blank("company"), F.lit(DEFAULT_COMPANY)).otherwise(F.col("company")),
        "entry_type": decode_entry_type("entry_type"),
        "batch_id": F.date_format(file_stamp("extract_file"), "yyyyMMdd"),
    })


def refused_rows(rows: DataFrame) -> DataFrame:
    """Ledger or value rows without an item or a posting date, whole, with the reason."""
    reason = F.when(is_blank("item_no"), F.lit(REASON_ITEM)).when(F.col("posting_date").isNull(), F.lit(REASON_DATE))
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def purchase_value_accepted(values: DataFrame) -> Column:
    return (
        (decode_entry_type("ile_entry_type") == "Purchase") & ~is_blank("item_no") & F.col("posting_date").isNotNull()
    )


def load_purchase_values(values: DataFrame) -> DataFrame:
    """Purchase value entries with an item and a posting date, with all their columns."""
    return values.filter(purchase_value_accepted(values))


def load_document_lines(po_lines: DataFrame, sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Loaded and rejected counts per document entity, each with its own
    required fields."""
    po = po_lines.select(F.lit("po_lines").alias("entity"), (~is_blank("po_no")).alias("ok"))
    sl = sales.select(
        F.lit("sales_lines").alias("entity"), (~is_blank("item_no") & F.col("shipment_no").isNotNull()).alias("ok")
    )
    rt = receipts.filter(F.col("doc_kind") == "return").select(
        F.lit("returns").alias("entity"), (~is_blank("document_no")).alias("ok")
    )
    # A row without a verdict for each entity, so that one without rows counts 0.
    entities = po_lines.sparkSession.createDataFrame([("po_lines", None), ("sales_lines", None), ("returns", None)], "entity string, ok boolean")
    return (
        entities.unionByName(po)
        .unionByName(sl)
        .unionByName(rt)
        .groupBy("entity")
        .agg(F.count_if("ok").alias("loaded"), F.count_if(~F.col("ok")).alias("rejected"))
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, column count, non-null count and the
    smallest non-null value as text.  Each table is profiled in one
    aggregate pass, then unpivoted."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
            aggs.append(F.min(F.col(c)).cast("string").alias(f"_min{i}"))
        wide = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null"), F.col(f"_min{i}").alias("min_value"))
                for i, c in enumerate(cols)
            ]
        )
        long = wide.select(
            F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(entries)
        ).select(
            "table_name", "column_name", "rows", F.lit(len(cols)).alias("columns"), "non_null", "min_value"
        )
        out = long if out is None else out.unionByName(long)
    return out


def ledger_value_link_check(values: DataFrame, ledger: DataFrame) -> DataFrame:
    """Value entries whose ledger entry is missing, or whose ledger rows
    all carry another item.  Semi and anti joins on keys only, so a
    repeated ledger entry never multiplies a value entry."""
    entries = ledger.select(F.col("entry_no").alias("_e")).distinct()
    pairs = ledger.select(F.col("entry_no").alias("_e"), F.col("item_no").alias("_i")).distinct()
    v = values.select("entry_no", "ile_entry_no", "item_no")
    missing = v.join(entries, v["ile_entry_no"] == entries["_e"], "left_anti").select(
        "entry_no", "ile_entry_no", F.lit("missing entry").alias("issue")
    )
    present = v.join(entries, v["ile_entry_no"] == entries["_e"], "left_semi")
    mismatch = present.join(
        pairs, (present["ile_entry_no"] == pairs["_e"]) & present["item_no"].eqNullSafe(pairs["_i"]), "left_anti"
    ).select("entry_no", "ile_entry_no", F.lit("item mismatch").alias("issue"))
    return missing.unionByName(mismatch)


def item_customer_reach(ledger: DataFrame) -> DataFrame:
    """Approximate distinct customers per item from ledger sales.

    One theta sketch per item, of at most 2**14 hashes: exact while an item
    has fewer customers, and within 1 % (standard error) beyond.  Only
    sketches are shuffled.
    """
    sales = ledger.filter((decode_entry_type("entry_type") == "Sale") & ~is_blank("source_no"))
    reach = sales.groupBy("item_no").agg(F.theta_sketch_agg(F.trim("source_no"), 14).alias("sketch"))
    return reach.select("item_no", F.theta_sketch_estimate("sketch").cast("double").alias("customers"))


def reject_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return reject_audit(read_table(spark, root, "item_ledger"))





def load_document_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return load_document_lines(
        read_table(spark, root, "purchase_line"), read_table(spark, root, "sales_line"), read_table(spark, root, "receipt_line")
    )


PROFILED_TABLES = ["item_ledger", "value_entry", "purchase_line", "receipt_line", "sales_line"]


def table_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return table_profile({t: read_table(spark, root, t) for t in PROFILED_TABLES})


def ledger_value_link_check_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_value_link_check(read_table(spark, root, "value_entry"), read_table(spark, root, "item_ledger"))


def approx_item_customer_reach_job(spark: SparkSession, root: str) -> DataFrame:
    return item_customer_reach(read_table(spark, root, "item_ledger"))


REJECT_AUDIT_SQL = """
SELECT extract_file AS batch, count(*) AS row_count,
       count(*) FILTER (WHERE NOT (coalesce(trim(item_no), '') = '' OR posting_date IS NULL)) AS rows_inserted,
       count(*) FILTER (WHERE coalesce(trim(item_no), '') = '' OR posting_date IS NULL) AS rows_rejected
FROM item_ledger GROUP BY 1
"""

_DEC = decode_entry_type_sql("entry_type")
_LABELS = ", ".join(f"'{x}'" for x in ENTRY_TYPE_LABELS)

QUARANTINE_LEDGER_ROWS_SQL = f"""
SELECT entry_no, company, {_DEC} AS entry_type,
       CASE WHEN coalesce(trim(item_no), '') = '' THEN 'missing item'
            WHEN posting_date IS NULL THEN 'missing date'
            WHEN quantity IS NULL THEN 'missing quantity'
            WHEN NOT coalesce({_DEC} IN ({_LABELS}), false) THEN 'unknown entry type' END AS reason
FROM item_ledger
"""

LOAD_LEDGER_BATCHES_SQL = f"""
SELECT entry_no, CASE WHEN coalesce(trim(company), '') = '' THEN 'C1' ELSE company END AS company,
       posting_date, {_DEC} AS entry_type, item_no, location_code, quantity,
       replace(regexp_extract(extract_file, '_(\\d{{8}}|\\d{{4}}_\\d{{2}}_\\d{{2}})\\.csv(\\.partial)?$', 1), '_', '') AS batch_id
FROM item_ledger WHERE coalesce(trim(item_no), '') <> '' AND posting_date IS NOT NULL
"""

LOAD_PURCHASE_VALUES_SQL = f"""
SELECT entry_no, company, posting_date, item_no, source_no, cost_amount_actual FROM value_entry
WHERE {decode_entry_type_sql('ile_entry_type')} = 'Purchase' AND coalesce(trim(item_no), '') <> ''
  AND posting_date IS NOT NULL
"""

LOAD_DOCUMENT_LINES_SQL = """
SELECT 'po_lines' AS entity, count(*) FILTER (WHERE coalesce(trim(po_no), '') <> '') AS loaded,
       count(*) FILTER (WHERE coalesce(trim(po_no), '') = '') AS rejected FROM purchase_line
UNION ALL
SELECT 'sales_lines', count(*) FILTER (WHERE coalesce(trim(item_no), '') <> '' AND shipment_no IS NOT NULL),
       count(*) FILTER (WHERE NOT (coalesce(trim(item_no), '') <> '' AND shipment_no IS NOT NULL)) FROM sales_line
UNION ALL
SELECT 'returns', count(*) FILTER (WHERE coalesce(trim(document_no), '') <> ''),
       count(*) FILTER (WHERE coalesce(trim(document_no), '') = '') FROM receipt_line WHERE doc_kind = 'return'
"""

LEDGER_VALUE_LINK_CHECK_SQL = """
SELECT v.entry_no, v.ile_entry_no,
       CASE WHEN NOT EXISTS (SELECT 1 FROM item_ledger l WHERE l.entry_no = v.ile_entry_no) THEN 'missing entry'
            ELSE 'item mismatch' END AS issue
FROM value_entry v
WHERE NOT EXISTS (SELECT 1 FROM item_ledger l WHERE l.entry_no = v.ile_entry_no)
   OR NOT EXISTS (SELECT 1 FROM item_ledger l WHERE l.entry_no = v.ile_entry_no AND l.item_no IS NOT DISTINCT FROM v.item_no)
"""

# Columns of the profiled tables, for the reference SQL of the profile.
PROFILED_COLUMNS = {
    "item_ledger": "entry_no company posting_date entry_type document_no item_no location_code quantity "
    "invoiced_quantity remaining_quantity source_no order_no drop_shipment extract_file extracted_at",
    "value_entry": "entry_no ile_entry_no company posting_date ile_entry_type document_no item_no location_code "
    "source_no invoiced_quantity valued_quantity cost_amount_actual sales_amount_actual",
    "purchase_line": "po_no document_type line_no type item_no location_code quantity qty_received qty_invoiced "
    "outstanding_qty direct_unit_cost unit_cost_lcy drop_shipment expected_receipt_date",
    "receipt_line": "doc_kind document_no line_no order_no vendor_no posting_date type item_no location_code quantity "
    "direct_unit_cost return_order_no return_reason",
    "sales_line": "source_system document_type document_no line_no customer_no customer_name location_code item_no "
    "description quantity outstanding_quantity uom unit_price line_discount_pct line_amount shipment_date "
    "qty_on_hand is_drop_ship salesperson order_date shipment_no shipment_posting_date extracted_at",
}


def _profile_sql() -> str:
    parts = []
    for table, cols in PROFILED_COLUMNS.items():
        names = cols.split()
        for c in names:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, {len(names)} AS columns,"
                f" count({c}) AS non_null, CAST(min({c}) AS VARCHAR) AS min_value FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()
