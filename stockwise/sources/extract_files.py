"""Landed extract files: header-aliased CSV and paged JSON feeds.

CSV extracts carry ERP headers (``No.``, ``Unit Cost``, ``Qty. on Hand``)
that vary between export paths.  ``read_extract_csv`` reads every
complete file of an entity as text, groups files by their header line,
and conforms each group's headers to canonical column names before the
groups are unioned, so two layouts never get mixed up by position.
Each row keeps its ``file_name`` and ``row_no`` (position in its file),
which is the arrival order the master upserts rely on.

JSON feeds land as pages, one JSON document per line with the records in
a ``value`` array.  ``feed_scan`` flattens readable pages and sets aside
pages that do not parse, with a count, instead of failing the load.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from stockwise.sources.storage import list_names

# Item extract headers (lower-cased, trimmed) and the columns they load into.
ITEM_ALIASES = {
    "no.": "item_no", "no": "item_no", "item no.": "item_no", "item no": "item_no",
    "description": "description", "description 2": "description_2",
    "base unit of measure": "base_uom", "unit cost": "unit_cost",
    "standard cost": "standard_cost", "unit price": "unit_price",
    "vendor no.": "vendor_no", "vendor no": "vendor_no",
    "blocked": "blocked", "lead time calculation": "lead_time_calc",
    "item category code": "item_category_code",
    "last date modified": "last_date_modified",
    "quantity on hand": "qty_on_hand", "qty. on hand": "qty_on_hand",
    "inventory posting group": "inventory_posting_group",
    "reordering policy": "reordering_policy", "reorder point": "reorder_point",
    "safety stock quantity": "safety_stock_qty",
    "minimum order quantity": "minimum_order_qty", "min. order qty": "minimum_order_qty",
    "maximum order quantity": "maximum_order_qty", "max. order qty": "maximum_order_qty",
    "reorder quantity": "reorder_quantity", "maximum inventory": "maximum_inventory",
    "order multiple": "order_multiple",
    "costing method": "costing_method", "purchasing code": "purchasing_code",
    "sales blocked": "sales_blocked", "purchasing blocked": "purchasing_blocked",
    "inventory planning group": "inventory_planning_group",
    "drop shipment": "drop_shipment_flag",
}

# Item ledger extract headers and their columns; "order no_" is the header
# one export path writes for the order number.
LEDGER_ALIASES = {
    "posting date": "posting_date", "entry type": "entry_type",
    "document type": "document_type",
    "document no.": "document_no", "document no": "document_no",
    "item no.": "item_no", "item no": "item_no",
    "description": "description", "location code": "location_code",
    "quantity": "quantity", "invoiced quantity": "invoiced_quantity",
    "remaining quantity": "remaining_quantity",
    "source no.": "source_no", "source no": "source_no",
    "source type": "source_type",
    "entry no.": "entry_no", "entry no": "entry_no",
    "item category code": "item_category_code", "drop shipment": "drop_shipment",
    "order type": "order_type", "order no.": "order_no", "order no": "order_no", "order no_": "order_no",
    "branch code": "branch_code", "global dimension 1 code": "branch_code",
    "company source": "company_source",
}

# Sales line feed fields, by the column each one loads into.
SALES_LINE_FIELDS = {
    "document_type": "Document_Type",
    "document_no": "Document_No",
    "line_no": "Line_No",
    "customer_no": "Sell_to_Customer_No",
    "customer_name": "Sell_to_Customer_Name",
    "location_code": "Location_Code",
    "item_no": "No",
    "description": "Description",
    "quantity": "Quantity",
    "outstanding_quantity": "Outstanding_Quantity",
    "uom": "Unit_of_Measure_Code",
    "line_amount": "Line_Amount",
    "shipment_date": "Shipment_Date",
    "qty_on_hand": "Inventory",
    "is_drop_ship": "Drop_Shipment",
}


# Extract CSVs have no null: an empty field is the blank string, so no
# text is read as null.
NO_NULL_TEXT = "\u0000"


class MissingColumnError(KeyError):
    """A required column has no matching header."""


def normalise_header(name: str) -> str:
    return name.replace("\ufeff", "").strip().lower()


def resolve_headers(headers: Sequence[str], aliases: Mapping[str, str], required: Sequence[str] = ()) -> dict[str, int]:
    """Canonical column -> position.  A header maps through ``aliases``
    (else stays as its normalised self); when two headers give the same
    column the last one wins.  A required column missing after that is
    looked up by substring among the columns; none aborts the load."""
    out: dict[str, int] = {}
    for i, h in enumerate(headers):
        key = normalise_header(h)
        out[aliases.get(key, key)] = i
    for col in required:
        if col in out:
            continue
        match = next((c for c in out if col in c), None)
        if match is None:
            raise MissingColumnError(col)
        out[col] = out[match]
    return out


def conform_columns(df: DataFrame, aliases: Mapping[str, str], required: Sequence[str] = ()) -> DataFrame:
    """Rename a raw frame's columns to canonical names.  Columns are first
    renamed by position, since raw headers hold dots and spaces."""
    positions = resolve_headers(df.columns, aliases, required)
    raw = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return raw.select(*[F.col(f"_c{i}").alias(name) for name, i in positions.items()])


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    target = p
    if fs.getFileStatus(p).isDirectory():
        parts = sorted(
            (st.getPath() for st in fs.listStatus(p) if not st.getPath().getName().startswith(("_", "."))),
            key=lambda x: x.getName(),
        )
        target = parts[0]
    stream = fs.open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def complete_files(spark: SparkSession, folder: str, entity: str) -> list[str]:
    """Landed ``<entity>_*.csv`` files of ``folder``, never ``.partial``."""
    return [f"{folder.rstrip('/')}/{n}" for n in list_names(spark, folder) if n.startswith(f"{entity}_") and n.endswith(".csv")]


def choose_extract_file(spark: SparkSession, dirs: Sequence[str], entity: str, company: str) -> str | None:
    """The extract to load for an entity and company: the first folder in
    ``dirs`` holding a complete matching file wins, and within it the
    file with the latest stamp (then the greatest name)."""
    from stockwise.functions.files import FILE_NAME_PATTERN

    pattern = re.compile(FILE_NAME_PATTERN)
    for folder in dirs:
        found = []
        for name in list_names(spark, folder):
            m = pattern.match(name)
            if m and m.group(1) == entity and m.group(2) == company and not m.group(4):
                found.append((m.group(3).replace("_", ""), name))
        if found:
            return f"{folder.rstrip('/')}/{max(found)[1]}"
    return None


def read_extract_csv(
    spark: SparkSession,
    folder: str,
    entity: str,
    aliases: Mapping[str, str],
    required: Sequence[str] = (),
) -> DataFrame:
    """All complete CSV files of ``entity`` as strings with canonical
    columns, ``file_name`` and ``row_no`` (1-based position in its file).

    An extract is one file or a folder of part files.  Parts are read whole
    (``multiLine``), so quoted line breaks stay in their field and rows keep
    their order.  Rows are numbered within their part, which is already one
    task, and go on from the parts before it.
    """
    groups: dict[str, list[str]] = {}
    for path in complete_files(spark, folder, entity):
        groups.setdefault(_first_line(spark, path), []).append(path)
    frames = []
    for header_line, paths in groups.items():
        headers = next(csv.reader([header_line]))
        positions = resolve_headers(headers, aliases, required)
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .option("nullValue", NO_NULL_TEXT)
            .csv(paths)
        )
        data = raw.toDF(*[f"_c{i}" for i in range(len(raw.columns))])
        frames.append(
            data.select(
                F.col("_metadata.file_path").alias("_path"),
                F.monotonically_increasing_id().alias("_seq"),
                *[F.col(f"_c{i}").alias(name) for name, i in positions.items()],
            )
        )
    if not frames:
        raise FileNotFoundError(f"no complete {entity} files under {folder}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    file_name = F.regexp_extract("_path", r"([^/]+\.csv)(/[^/]*)?$", 1)
    parts = out.groupBy("_path").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(F.regexp_extract("_path", r"^(.+?\.csv)(/[^/]*)?$", 1)).orderBy("_path")
    before = F.coalesce(F.sum("_rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_path", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("_path").orderBy("_seq"))
    numbered = out.withColumn("_within", within).join(parts, "_path").withColumn("row_no", F.col("_before") + F.col("_within"))
    cols = [c for c in out.columns if c not in ("_path", "_seq")]
    return numbered.select(file_name.alias("file_name"), F.col("row_no").cast("int").alias("row_no"), *cols)


def feed_scan(
    spark: SparkSession,
    folder: str,
    fields: Mapping[str, str],
    columns: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Flatten landed feed pages into rows.

    ``fields`` maps each output column to its feed field; values are
    trimmed strings, and output ``columns`` with no feed field are blank.
    Returns (rows, quarantined pages and records with their raw text): a
    record that is no JSON object is set aside alone, without its page.
    Numbers in the other records of such a page lose trailing zeros.  Null
    records hold nothing and are skipped.
    """
    record = StructType([StructField(f, StringType()) for f in fields.values()])
    page = StructType([StructField("value", ArrayType(record)), StructField("_corrupt", StringType())])
    pages = (
        spark.read.schema(page)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .json(folder)
        .withColumn("page_file", F.col("_metadata.file_name"))
    )
    whole = pages.filter(F.col("_corrupt").isNull()).select(F.explode("value").alias("r"))
    # The parsed column is referenced too: Spark refuses a query on the
    # corrupt-record column alone.
    broken = pages.filter(F.col("_corrupt").isNotNull() & F.col("value").isNull())
    broken = broken.select("page_file", "_corrupt", F.from_json("_corrupt", "value array<string>")["value"].alias("texts"))
    records = broken.select("page_file", F.explode("texts").alias("raw"))
    is_object = F.col("raw").startswith("{")
    rescued = records.filter(is_object).select(F.from_json("raw", record).alias("r"))
    rows = whole.unionByName(rescued).filter(F.col("r").isNotNull())
    bad = broken.filter(F.col("texts").isNull()).select("page_file", F.col("_corrupt").alias("raw")).unionByName(records.filter(~is_object))
    out_cols = list(columns or fields.keys())
    select = [
        (F.trim(F.col(f"r.{fields[c]}")) if c in fields else F.lit("")).alias(c)
        for c in out_cols
    ]
    return rows.select(*select), bad
